"""DuckDB SQL equivalents of the queries over per-sample call records."""

from exospark.queries.alignments_sql import NORMALIZED_CONTIG
from exospark.queries.cohort_sql import PHENOTYPED_CTES

FILTER_LABELS = """coalesce(nullif(concat_ws(';',
    if(fs > 60, 'FS60', NULL), if(mq < 40, 'MQ40', NULL), if(mq_rank_sum < -12.5, 'MQRankSum-12.5', NULL),
    if(qd < 2, 'QD2', NULL), if(qual < 30 AND isfinite(qual), 'QUAL30', NULL),
    if(read_pos_rank_sum < -8, 'ReadPosRankSum-8', NULL), if(sor > 3, 'SOR3', NULL)), ''), 'PASS')"""

_METRIC = "[x FOR x IN [try_cast(regexp_extract(info, '(^|;){}=([^;]*)', 2) AS DOUBLE)] IF isfinite(x)][1]"

RECORDS = f"""
typed AS (
    SELECT *, string_split(alt, ',') AS alts,
        [regexp_full_match(ref || '>' || allele, '[ACGT]>[ACGT]') FOR allele IN string_split(alt, ',')] AS snp_alleles,
        try_cast(regexp_split_to_array(gt, '[/|]')[1] AS INT) AS allele1,
        try_cast(regexp_split_to_array(gt, '[/|]')[2] AS INT) AS allele2,
        {_METRIC.format("QD")} AS qd, {_METRIC.format("SOR")} AS sor, {_METRIC.format("FS")} AS fs,
        {_METRIC.format("MQ")} AS mq, {_METRIC.format("MQRankSum")} AS mq_rank_sum,
        {_METRIC.format("ReadPosRankSum")} AS read_pos_rank_sum
    FROM (SELECT DISTINCT * FROM sample_calls)),
records AS (SELECT *, list_bool_and(snp_alleles) AS is_snp, {FILTER_LABELS} AS filters FROM typed),
latest AS (SELECT * FROM records QUALIFY called_at = max(called_at) OVER (PARTITION BY sample_id, contig, pos, ref)),
snps AS (SELECT * FROM latest WHERE is_snp)"""

IS_CANONICAL = "regexp_full_match(contig, 'chr([1-9]|1[0-9]|2[0-2]|X|Y|M)')"

_MERGED = """
merged_input AS (SELECT * FROM snps WHERE {condition}),
sites AS (
    SELECT contig, pos, ref, list_sort(list_distinct(flatten(list(alts)))) AS merged_alts, count(*) AS n_records,
        max(qual) AS qual, sum(dp)::BIGINT AS dp,
        list_sort(list_distinct(flatten(list(string_split(filters, ';')) FILTER (filters <> 'PASS')))) AS failed
    FROM merged_input GROUP BY ALL),
cells AS (
    SELECT contig, pos, ref, sample_id, gt, ad, merged_input.dp, gq,
        [ad[1]] || [ad[list_position(alts, allele) + 1] FOR allele IN merged_alts] AS depths,
        coalesce(list_position(merged_alts, alts[allele1]), 0) AS one,
        coalesce(list_position(merged_alts, alts[allele2]), 0) AS two
    FROM (SELECT *, unnest((SELECT list(DISTINCT sample_id) FROM sample_calls)) AS sample_id FROM sites)
    LEFT JOIN merged_input USING (contig, pos, ref, sample_id)),
merged AS (
    SELECT *, array_to_string(merged_alts, ',') AS alt,
        coalesce(nullif(array_to_string(failed, ';'), ''), 'PASS') AS filters
    FROM sites JOIN (
        SELECT contig, pos, ref, string_agg(
            CASE WHEN gt IS NULL THEN '{absent}' WHEN contains(gt, '.') THEN './.'
                ELSE least(one, two) || '/' || greatest(one, two) END, ',' ORDER BY sample_id) AS genotypes
        FROM cells GROUP BY ALL) USING (contig, pos, ref))"""

_CATALOGUE_ENTRIES = f"""
catalogued AS (SELECT *, {NORMALIZED_CONTIG} AS chromosome, unnest(string_split(alt, ',')) AS allele FROM known_variants)"""

_CARRIED_ALLELES = f"""
carried AS (
    SELECT sample_id, contig, {NORMALIZED_CONTIG} AS chromosome, pos, ref, alts[number] AS allele, count(*)::INT AS copies
    FROM (SELECT *, unnest([allele1, allele2]) AS number FROM snps WHERE filters = 'PASS' AND NOT contains(gt, '.'))
    WHERE number > 0 GROUP BY ALL)"""

# Explode each transcript into one row per base, numbered in the direction of transcription.
_EFFECTS = f"""
alleles AS (
    SELECT DISTINCT * FROM (
        SELECT contig, {NORMALIZED_CONTIG} AS chromosome, pos, ref, unnest(string_split(alt, ',')) AS allele FROM {{records}})
    WHERE regexp_full_match(ref || '>' || allele, '[ACGT]>[ACGT]')),
models AS (
    SELECT * EXCLUDE (contig), {NORMALIZED_CONTIG} AS chromosome, if(strand = '+', 1, -1) AS direction,
        exons[1].exon_start + 1 AS lowest, exons[-1].exon_end AS highest
    FROM transcripts),
numbered_exons AS (SELECT *, unnest(range(1, len(exons) + 1)) AS n FROM models),
exon_bases AS (
    SELECT transcript_id, chromosome, direction, pos, pos BETWEEN cds_start + 1 AND cds_end AS is_coding,
        if(direction = 1, n, n_exons + 1 - n) || '/' || n_exons AS exon_rank,
        n > 1 AND pos - low <= 3 OR n < n_exons AND high - pos < 3 AS beside_intron
    FROM (
        SELECT * EXCLUDE (exons), len(exons) AS n_exons, exons[n].exon_start AS low, exons[n].exon_end AS high,
            unnest(range(exons[n].exon_start + 1, exons[n].exon_end + 1)) AS pos
        FROM numbered_exons)),
intron_bases AS (
    SELECT transcript_id, pos, row_number() OVER (PARTITION BY transcript_id, n ORDER BY pos * direction) AS from_start,
        row_number() OVER (PARTITION BY transcript_id, n ORDER BY pos * direction DESC) AS from_end
    FROM (
        SELECT transcript_id, n, direction, unnest(range(exons[n].exon_end + 1, exons[n + 1].exon_start + 1)) AS pos
        FROM numbered_exons WHERE n < len(exons))),
regions AS (
    SELECT a.contig, a.pos, ref, allele, coalesce(m.transcript_id, '') AS transcript_id, gene, gene_id, biotype,
        m.direction, exon_rank,
        CASE WHEN m.transcript_id IS NULL THEN 'intergenic_region'
            WHEN a.pos < lowest THEN if(strand = '+', 'upstream_gene_variant', 'downstream_gene_variant')
            WHEN a.pos > highest THEN if(strand = '+', 'downstream_gene_variant', 'upstream_gene_variant')
            WHEN from_start <= 2 THEN 'splice_donor_variant' WHEN from_end <= 2 THEN 'splice_acceptor_variant'
            WHEN from_start > 0 THEN 'intron_variant'
            WHEN cds_start + cds_end IS NULL THEN 'non_coding_transcript_exon_variant'
            WHEN is_coding THEN 'coding_sequence_variant'
            WHEN a.pos <= cds_start THEN if(strand = '+', '5_prime_UTR_variant', '3_prime_UTR_variant')
            ELSE if(strand = '+', '3_prime_UTR_variant', '5_prime_UTR_variant') END AS region,
        coalesce(beside_intron, least(from_start, from_end) BETWEEN 3 AND 8, false) AS splice_region,
        nullif(greatest(lowest - a.pos, a.pos - highest, 0), 0)::INT AS distance
    FROM alleles a LEFT JOIN models m ON a.chromosome = m.chromosome AND a.pos BETWEEN lowest - 5000 AND highest + 5000
    LEFT JOIN exon_bases e ON e.transcript_id = m.transcript_id AND e.pos = a.pos
    LEFT JOIN intron_bases i ON i.transcript_id = m.transcript_id AND i.pos = a.pos),
coding_bases AS (
    SELECT transcript_id, pos, if(direction = 1, base, translate(base, 'ACGT', 'TGCA')) AS base,
        row_number() OVER (PARTITION BY transcript_id ORDER BY pos * direction) AS cds_pos
    FROM exon_bases JOIN (
        SELECT {NORMALIZED_CONTIG} AS chromosome, tile_start + i AS pos, upper(seq[i]) AS base
        FROM (SELECT *, unnest(range(1, length(seq) + 1)) AS i FROM genome_tiles)) USING (chromosome, pos)
    WHERE is_coding),
codons AS (
    SELECT transcript_id, (cds_pos + 2) // 3 AS codon_no, string_agg(base, '' ORDER BY cds_pos) AS codon
    FROM coding_bases GROUP BY ALL),
-- The standard genetic code, in the usual order TTT, TTC, TTA, TTG, TCT and so on.
code AS (
    SELECT 'TCAG'[n // 16 + 1] || 'TCAG'[n // 4 % 4 + 1] || 'TCAG'[n % 4 + 1] AS triplet, regexp_extract_all(
        'Phe Phe Leu Leu Ser Ser Ser Ser Tyr Tyr *   *   Cys Cys *   Trp
         Leu Leu Leu Leu Pro Pro Pro Pro His His Gln Gln Arg Arg Arg Arg
         Ile Ile Ile Met Thr Thr Thr Thr Asn Asn Lys Lys Ser Ser Arg Arg
         Val Val Val Val Ala Ala Ala Ala Asp Asp Glu Glu Gly Gly Gly Gly', '[A-Za-z*]+')[n + 1] AS residue
    FROM range(64) numbers(n)),
changes AS (
    SELECT *, (cds_pos + 2) // 3 AS codon_no, (cds_pos - 1) % 3 AS frame,
        if(direction = 1, ref || '>' || allele, translate(ref || '>' || allele, 'ACGT', 'TGCA')) AS change
    FROM regions JOIN coding_bases USING (transcript_id, pos)),
coding AS (
    SELECT contig, pos, ref, allele, transcript_id, cds_pos::INT AS cds_pos,
        CASE WHEN was.residue IS NULL THEN 'coding_sequence_variant'
            WHEN codon_no = 1 AND codon = 'ATG' THEN 'start_lost'
            WHEN was.residue = now.residue THEN 'synonymous_variant' WHEN was.residue = '*' THEN 'stop_lost'
            WHEN now.residue = '*' THEN 'stop_gained' ELSE 'missense_variant' END AS effect,
        CASE effect WHEN 'coding_sequence_variant' THEN 'MODIFIER' WHEN 'synonymous_variant' THEN 'LOW'
            WHEN 'missense_variant' THEN 'MODERATE' ELSE 'HIGH' END AS impact,
        exon_rank, 'c.' || cds_pos || change AS hgvs_c, 'p.' || was.residue || codon_no || now.residue AS hgvs_p
    FROM changes JOIN codons USING (transcript_id, codon_no) LEFT JOIN code was ON was.triplet = codon
    LEFT JOIN code now ON now.triplet = left(codon, frame) || change[3] || substr(codon, frame + 2)),
entries AS (
    SELECT contig, pos, ref, allele, transcript_id, gene, gene_id, biotype, hgvs_c, hgvs_p,
        coalesce(coding.effect, region) || if(splice_region, '&splice_region_variant', '') AS effect,
        coalesce(
            nullif(coding.impact, 'MODIFIER'),
            CASE WHEN region LIKE 'splice%' THEN 'HIGH' WHEN splice_region THEN 'LOW' ELSE 'MODIFIER' END) AS impact
    FROM regions LEFT JOIN coding USING (contig, pos, ref, allele, transcript_id))"""

_IDS = f"""
{_CATALOGUE_ENTRIES},
matching_ids AS (
    SELECT r.contig, pos, ref, r.alt, variant_id, min(catalogue <> 'population') AS comes_later
    FROM (SELECT *, {NORMALIZED_CONTIG} AS chromosome, unnest(string_split(alt, ',')) AS allele FROM {{records}}) r
    JOIN catalogued USING (chromosome, pos, ref, allele) WHERE variant_id IS NOT NULL GROUP BY ALL),
named AS (
    SELECT contig, pos, ref, alt, string_agg(variant_id, ';' ORDER BY comes_later, variant_id) AS ids
    FROM (SELECT DISTINCT contig, pos, ref, alt FROM {{records}}) LEFT JOIN matching_ids USING (contig, pos, ref, alt)
    GROUP BY ALL)"""

_COHORT = f"{RECORDS}, {_MERGED.format(condition=IS_CANONICAL, absent='0/0')}"

LABELLED_SNPS = f"WITH {RECORDS} SELECT sample_id, contig, pos, ref, alt, gt, qual, dp, filters FROM snps"

METRIC_VALUES = f"""
WITH {RECORDS}
SELECT * FROM (
    SELECT unnest(['QUAL', 'QD', 'SOR', 'FS', 'MQ', 'MQRankSum', 'ReadPosRankSum']) AS metric,
        unnest([qual, qd, sor, fs, mq, mq_rank_sum, read_pos_rank_sum]) AS x
    FROM snps)
WHERE isfinite(x)"""

CALL_SUMMARY = f"""
WITH {RECORDS}, {_CATALOGUE_ENTRIES}, {_CARRIED_ALLELES},
by_allele AS (
    SELECT sample_id, count(*) FILTER (ref || allele IN ('AG', 'GA', 'CT', 'TC')) AS ti, count(*) - ti AS tv,
        count(catalogue) AS known
    FROM carried LEFT JOIN (
        SELECT DISTINCT catalogue, chromosome, pos, ref, allele FROM catalogued WHERE catalogue = 'population'
    ) USING (chromosome, pos, ref, allele)
    GROUP BY sample_id)
SELECT sample_id, count(*) AS n_calls, count(*) FILTER (is_snp) AS n_snps, count(*) FILTER (passes) AS n_pass,
    count(*) FILTER (passes AND allele1 <> allele2) AS n_het,
    count(*) FILTER (passes AND allele1 = allele2 AND allele1 > 0) AS n_hom_alt,
    coalesce(ti, 0) AS n_transitions, coalesce(tv, 0) AS n_transversions, coalesce(known, 0) AS n_known,
    ti / nullif(tv, 0) AS ti_tv
FROM (SELECT *, is_snp AND filters = 'PASS' AS passes FROM latest) LEFT JOIN by_allele USING (sample_id)
GROUP BY sample_id, ti, tv, known"""

MERGED_COHORT = f"WITH {_COHORT} SELECT contig, pos, ref, alt, qual, dp, filters, genotypes FROM merged"

MERGED_PASSING_CALLS = f"""
WITH {RECORDS}, {_MERGED.format(condition="filters = 'PASS'", absent="./.")}
SELECT contig, pos, ref, alt, n_records, qual, genotypes FROM merged"""

CLINICAL_CARRIERS = f"""
WITH {RECORDS}, {_CATALOGUE_ENTRIES}, {_CARRIED_ALLELES}, {PHENOTYPED_CTES}
SELECT sample_id, carried.contig, pos, ref, allele, copies, max(significance) AS significance,
    string_agg(DISTINCT variant_id, ';' ORDER BY variant_id) AS clinical_ids, severity
FROM carried JOIN catalogued USING (chromosome, pos, ref, allele) LEFT JOIN phenotyped USING (sample_id)
WHERE catalogue = 'clinical' AND significance IN ('pathogenic', 'likely_pathogenic') GROUP BY ALL"""

KNOWN_IDS = f"WITH {_IDS.format(records='sample_calls')} SELECT * FROM named"

ALLELE_REGIONS = f"""
WITH {_EFFECTS.format(records="sample_calls")}
SELECT contig, pos, ref, allele, transcript_id, gene_id, region, splice_region, distance FROM regions"""

CODING_EFFECTS = f"WITH {_EFFECTS.format(records='sample_calls')} SELECT * FROM coding"

COHORT_EFFECTS = f"""
WITH {_COHORT}, {_EFFECTS.format(records="merged")}, {_IDS.format(records="merged")}
SELECT if(contig = 'chrM', 'chrMT', contig) AS contig, pos, ref, allele, transcript_id, ids, effect, impact, gene,
    gene_id, biotype, hgvs_c, hgvs_p
FROM entries JOIN named USING (contig, pos, ref)"""

EFFECT_SUMMARY = f"""
WITH {_COHORT}, {_EFFECTS.format(records="merged")}
SELECT dimension, label, count(*) AS n_entries, count(DISTINCT (contig, pos, ref)) AS n_sites,
    count(*) FILTER (impact = 'HIGH') AS n_high
FROM (
    SELECT *, 'gene' AS dimension, gene_id AS label FROM entries WHERE transcript_id <> ''
    UNION ALL SELECT *, 'effect', unnest(string_split(effect, '&')) FROM entries
    UNION ALL SELECT *, 'impact', impact FROM entries
    UNION ALL SELECT *, 'all', 'all' FROM entries)
GROUP BY ALL"""

RELEASED_RECORDS = f"""
WITH {_COHORT},
entries AS (
    SELECT contig, pos, ref, 2 * count(*) FILTER (gt IS NULL OR NOT contains(gt, '.')) AS n_known,
        coalesce(flatten(list([one, two]) FILTER (NOT contains(gt, '.'))), []) AS numbers,
        string_agg(if(gt IS NULL, '0/0', concat_ws(':',
            if(contains(gt, '.'), './.', least(one, two) || '/' || greatest(one, two)),
            if(ad IS NULL, '.', array_to_string([coalesce(n::VARCHAR, '.') FOR n IN depths], ',')),
            coalesce(dp::VARCHAR, '.'), coalesce(gq::VARCHAR, '.'))), ' ' ORDER BY sample_id) AS samples
    FROM cells GROUP BY contig, pos, ref)
SELECT contig, pos, ref,
    row_number() OVER (ORDER BY coalesce(try_cast(contig[4:] AS INT), 22 + instr('XYM', contig[4:])), pos) AS record_no,
    alt, qual, filters,
    concat_ws(';',
        'AC=' || array_to_string([len([n FOR n IN numbers IF n = i + 1]) FOR i IN range(len(merged_alts))], ','),
        'AN=' || n_known, 'DP=' || dp) AS info,
    samples
FROM merged JOIN entries USING (contig, pos, ref)"""

CATALOGUED_ALLELES = f"""
WITH {RECORDS}, {_CATALOGUE_ENTRIES},
scale AS (SELECT ['pathogenic', 'likely_pathogenic', 'uncertain', 'likely_benign', 'benign'] AS grades),
listed AS (
    SELECT chromosome, pos, ref, allele, variant_id, grades, min(catalogue <> 'population') AS comes_later,
        min(list_position(grades, significance)) FILTER (catalogue = 'clinical') AS grade
    FROM catalogued, scale GROUP BY ALL),
carriers AS (
    SELECT {NORMALIZED_CONTIG} AS chromosome, pos, ref, alts[number] AS allele, count(DISTINCT sample_id) AS n
    FROM (SELECT *, unnest([allele1, allele2]) AS number FROM latest) WHERE number > 0 GROUP BY ALL)
SELECT chromosome AS contig, pos, ref, allele, string_agg(variant_id, ';' ORDER BY comes_later, variant_id) AS ids,
    grades[min(grade)] AS significance, coalesce(n, 0) AS n_carriers
FROM listed LEFT JOIN carriers USING (chromosome, pos, ref, allele) GROUP BY chromosome, pos, ref, allele, grades, n"""

# Annotate each affected base's region as if it were a SNP, then apply the indel to the coding sequence per base.
INDEL_EFFECTS = f"""
WITH indels AS (
    SELECT row_number() OVER (ORDER BY contig, pos, ref, allele) AS id, *,
        least(length(ref), length(allele)) AS shorter,
        len([n FOR n IN range(1, shorter + 1) IF left(ref, n) = left(allele, n)]) AS head,
        len([n FOR n IN range(1, shorter - head + 1) IF right(ref, n) = right(allele, n)]) AS tail,
        pos + head - 1 AS before, pos + length(ref) - tail AS after, allele[head + 1:length(allele) - tail] AS inserted
    FROM (SELECT DISTINCT * FROM (SELECT contig, pos, ref, unnest(string_split(alt, ',')) AS allele FROM sample_calls))
    WHERE length(ref) <> length(allele) AND allele <> '*'),
touched AS (
    SELECT id, contig, unnest(if(after > before + 1, range(before + 1, after), [before, after])) AS pos,
        'A' AS ref, 'C' AS alt
    FROM indels),
{_EFFECTS.format(records="touched")},
paired AS (
    SELECT id, transcript_id, direction, string_agg(DISTINCT region, '&' ORDER BY region) AS regions,
        bool_or(splice_region) AS splice_region
    FROM touched JOIN regions USING (contig, pos) WHERE transcript_id <> '' GROUP BY ALL),
pieces AS (
    SELECT id, transcript_id, string_agg(base, '' ORDER BY cds_pos) AS old,
        concat(
            string_agg(base, '' ORDER BY cds_pos) FILTER (if(direction = 1, b.pos <= before, b.pos >= after)),
            if(count(*) FILTER (b.pos IN (before, after)) < 2, '',
                if(direction = 1, inserted, reverse(translate(inserted, 'ACGT', 'TGCA')))),
            string_agg(base, '' ORDER BY cds_pos) FILTER (if(direction = 1, b.pos >= after, b.pos <= before))) AS new
    FROM indels JOIN paired USING (id) JOIN coding_bases b USING (transcript_id)
    GROUP BY id, transcript_id, direction, inserted),
letters AS (
    SELECT map(list('TCAG'[n // 16 + 1] || 'TCAG'[n // 4 % 4 + 1] || 'TCAG'[n % 4 + 1]),
        list('FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG'[n + 1])) AS letter
    FROM range(64) numbers(n)),
translated AS (
    SELECT id, transcript_id, old, new,
        [coalesce(letter[codon], 'X') FOR codon IN regexp_extract_all(old, '...')] AS was,
        [coalesce(letter[codon], 'X') FOR codon IN regexp_extract_all(new, '...')] AS now
    FROM pieces, letters WHERE old <> new),
edited AS (
    SELECT id, transcript_id, len([r FOR r IN now IF r = '*']) - len([r FOR r IN was IF r = '*']) AS more_stops,
        CASE WHEN old LIKE 'ATG%' AND new NOT LIKE 'ATG%' THEN 'start_lost'
            WHEN (length(new) - length(old)) % 3 <> 0 THEN 'frameshift_variant'
            WHEN more_stops > 0 THEN 'stop_gained' WHEN more_stops < 0 THEN 'stop_lost'
            WHEN length(new) > length(old) THEN 'inframe_insertion' ELSE 'inframe_deletion' END AS effect,
        array_to_string(now[:coalesce(list_position(now, '*'), len(now))], '') AS protein
    FROM translated)
SELECT contig, pos, ref, allele, coalesce(transcript_id, '') AS transcript_id,
    coalesce(regions, 'intergenic_region') AS regions, effect,
    CASE WHEN effect NOT LIKE 'inframe%' OR regions LIKE '%splice%' THEN 'HIGH' WHEN effect IS NOT NULL THEN 'MODERATE'
        WHEN splice_region THEN 'LOW' ELSE 'MODIFIER' END AS impact,
    protein
FROM indels LEFT JOIN paired USING (id) LEFT JOIN edited USING (id, transcript_id)"""
