"""DuckDB SQL equivalents of the variant calling queries, computed per base."""

from exospark.queries.alignments_sql import DEDUPLICATED, GENOME_BASES, READS
from exospark.queries.calls_sql import FILTER_LABELS

# CTE templates for one calling pass. {reads} is the input reads relation and {p} is the CTE name prefix.
_EVIDENCE = """
{p}compared AS (
    SELECT b.*, ref, seq[place] AS base, ascii(qual[place]) - 33 AS q, mapq, is_reverse,
        least(place - 1, length(seq) - place) AS end_distance
    FROM aligned_bases b JOIN {reads} USING (sample_id, read_name, mate)
    JOIN genome g ON g.contig = b.contig AND g.pos = b.pos
    WHERE ref <> 'N' AND seq[place] <> 'N'),
{p}evidence AS (SELECT * FROM {p}compared WHERE mapq >= 20 AND q >= 10)"""

_CALLS = """
{p}alts AS (
    SELECT sample_id, contig, pos, base AS alt FROM {p}evidence WHERE base <> ref GROUP BY sample_id, contig, pos, base
    QUALIFY row_number() OVER (PARTITION BY sample_id, contig, pos ORDER BY count(*) DESC, base) = 1),
{p}weighed AS (
    SELECT *, pow(10, -q / 10) AS e, if(base = ref, 1 - e, e / 3) AS p_ref, if(base = alt, 1 - e, e / 3) AS p_alt
    FROM {p}evidence JOIN {p}alts USING (sample_id, contig, pos)),
{p}posteriors AS (
    SELECT sample_id, contig, pos, ref, alt, count(*) AS dp, sqrt(avg(mapq * mapq)) AS mq,
        count(*) FILTER (base = ref) AS ad_ref, count(*) FILTER (base = alt) AS ad_alt,
        count(*) FILTER (base = ref AND NOT is_reverse) AS a, count(*) FILTER (base = ref AND is_reverse) AS b,
        count(*) FILTER (base = alt AND NOT is_reverse) AS c, count(*) FILTER (base = alt AND is_reverse) AS d,
        log10(0.9985) + sum(log10(p_ref)) AS hom_ref, log10(0.001) + sum(log10((p_ref + p_alt) / 2)) AS het,
        log10(0.0005) + sum(log10(p_alt)) AS hom_alt
    FROM {p}weighed GROUP BY ALL),
{p}calls AS (
    SELECT *, greatest(hom_ref, het, hom_alt) AS top, if(hom_alt > het, '1/1', '0/1') AS gt,
        10 * (top - hom_ref + log10(pow(10, hom_ref - top) + pow(10, het - top) + pow(10, hom_alt - top))) AS qual
    FROM {p}posteriors WHERE qual >= 30)"""

_METRICS = """
{p}strand_tables AS (
    SELECT sample_id, contig, pos,
        lgamma(a + 1) + lgamma(b + 1) + lgamma(c + 1) + lgamma(d + 1)
            - lgamma(a + k + 1) - lgamma(b - k + 1) - lgamma(c - k + 1) - lgamma(d + k + 1) AS weight
    FROM (SELECT *, unnest(range(-least(a, d), least(b, c) + 1)) AS k FROM {p}calls)),
{p}fisher AS (
    SELECT sample_id, contig, pos, if(peak <= ln(1 + 1e-7), 0,
        10 / ln(10) * (peak + ln(sum(exp(weight - peak)))
            - ln(sum(exp(least(weight, 1))) FILTER (weight <= ln(1 + 1e-7))))) AS fs
    FROM (SELECT *, max(weight) OVER (PARTITION BY sample_id, contig, pos) AS peak FROM {p}strand_tables)
    GROUP BY sample_id, contig, pos, peak),
{p}ranks AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id, contig, pos, feature, x) AS tied,
        rank() OVER (PARTITION BY sample_id, contig, pos, feature ORDER BY x) AS lowest
    FROM (
        SELECT *, unnest(['mapq', 'distance']) AS feature, unnest([mapq, end_distance]) AS x
        FROM {p}weighed SEMI JOIN {p}calls USING (sample_id, contig, pos) WHERE base IN (ref, alt))),
{p}rank_sums AS (
    SELECT *, CASE WHEN n_alt BETWEEN 1 AND n - 1 AND most_tied < n THEN (alt_ranks - n_alt * (n + 1) / 2)
        / sqrt(n_alt * (n - n_alt) / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z
    FROM (
        SELECT sample_id, contig, pos, feature, count(*) AS n, count(*) FILTER (base = alt) AS n_alt,
            sum(lowest + (tied - 1) / 2) FILTER (base = alt) AS alt_ranks, sum(tied * tied - 1) AS ties,
            max(tied) AS most_tied
        FROM {p}ranks GROUP BY ALL)),
{p}measured AS (
    SELECT *, qual / dp AS qd, (a + 1) * (d + 1) / ((b + 1) * (c + 1)) AS odds,
        ln(odds + 1 / odds) + ln((least(a, b) + 1) / (greatest(a, b) + 1))
            - ln((least(c, d) + 1) / (greatest(c, d) + 1)) AS sor
    FROM {p}calls JOIN {p}fisher USING (sample_id, contig, pos) JOIN (
        SELECT sample_id, contig, pos, max(z) FILTER (feature = 'mapq') AS mq_rank_sum,
            max(z) FILTER (feature = 'distance') AS read_pos_rank_sum
        FROM {p}rank_sums GROUP BY ALL) USING (sample_id, contig, pos))"""

_CALLING_PASS = f"{_EVIDENCE}, {_CALLS}, {_METRICS}, {{p}}labelled AS (SELECT *, {FILTER_LABELS} AS filters FROM {{p}}measured)"

_RECALIBRATION = """
covariates AS (
    SELECT sample_id, read_name, mate, place, ascii(qual[place]) - 33 AS q,
        if(is_reverse, length(seq) + 1 - place, place) AS step, (if(mate = 2, -step, step))::VARCHAR AS cycle_level,
        CASE WHEN step > 1 AND NOT contains(substr(sequenced, step - 1, 2), 'N')
            THEN substr(sequenced, step - 1, 2) END AS context_level
    FROM (
        SELECT *, unnest(range(1, length(seq) + 1)) AS place
        FROM (SELECT *, if(is_reverse, reverse(translate(seq, 'ACGT', 'TGCA')), seq) AS sequenced FROM {reads}))),
errors AS (
    SELECT sample_id AS read_group, q::INT AS reported_q, covariate, level, count(*) AS n_obs,
        count(*) FILTER (base <> ref) AS n_err, -10 * log10((n_err + 1) / (n_obs + 2)) AS empirical_q
    FROM (
        SELECT *, unnest(['quality', 'cycle', 'context']) AS covariate,
            unnest(['', cycle_level, context_level]) AS level
        FROM compared JOIN covariates USING (sample_id, read_name, mate, place, q)
        ANTI JOIN (SELECT * FROM labelled WHERE filters = 'PASS') USING (sample_id, contig, pos) WHERE q >= 6)
    WHERE level IS NOT NULL GROUP BY sample_id, q, covariate, level),
cells AS (SELECT *, read_group AS sample_id, reported_q AS q FROM errors WHERE n_obs >= pow(10, reported_q / 10)),
new_qualities AS (
    SELECT *, coalesce(by_quality, q) AS baseline, if(q < 6, q, least(93, greatest(1, floor(
        baseline + coalesce(by_cycle - baseline, 0) + coalesce(by_context - baseline, 0) + 0.5))))::INT AS new_q
    FROM covariates
    LEFT JOIN (SELECT sample_id, q, empirical_q AS by_quality FROM cells WHERE covariate = 'quality')
        USING (sample_id, q)
    LEFT JOIN (SELECT sample_id, q, level AS cycle_level, empirical_q AS by_cycle FROM cells WHERE covariate = 'cycle')
        USING (sample_id, q, cycle_level)
    LEFT JOIN (
        SELECT sample_id, q, level AS context_level, empirical_q AS by_context FROM cells WHERE covariate = 'context'
    ) USING (sample_id, q, context_level)),
recalibrated AS (
    SELECT * REPLACE (coalesce(new_qual, '') AS qual, coalesce(n_changed, 0)::INT AS n_changed)
    FROM {reads} LEFT JOIN (
        SELECT sample_id, read_name, mate, string_agg(chr(new_q + 33), '' ORDER BY place) AS new_qual,
            count(*) FILTER (new_q <> q) AS n_changed
        FROM new_qualities GROUP BY ALL) USING (sample_id, read_name, mate))"""

_CALLING_CTES = f"{READS}, {GENOME_BASES}, {_CALLING_PASS.format(p='', reads='reads')}"

PILEUP = f"""
WITH {_CALLING_CTES}
SELECT sample_id, contig, pos, base, ref, count(*) FILTER (NOT is_reverse) AS n_forward,
    count(*) FILTER (is_reverse) AS n_reverse, sum(q)::BIGINT AS sum_quality
FROM evidence GROUP BY ALL"""

INDEL_EVIDENCE = f"""
WITH {READS},
contigs AS (SELECT contig, string_agg(upper(seq), '' ORDER BY tile_start) AS bases FROM genome_tiles GROUP BY ALL),
trusted AS (SELECT sample_id, read_name, mate, seq FROM reads WHERE mapq >= 20),
gaps AS (
    SELECT sample_id, contig, genome_start AS pos, substr(bases, genome_start, if(op = 'D', op_length, 0) + 1) AS ref,
        ref[1] || if(op = 'I', substr(seq, read_start + 1, op_length), '') AS alt
    FROM blocks JOIN trusted USING (sample_id, read_name, mate) JOIN contigs USING (contig)
    WHERE op IN ('I', 'D') AND op_before IN ('M', '=', 'X')),
covering AS (
    SELECT sample_id, contig, pos, count(*) AS n_covering
    FROM aligned_bases JOIN trusted USING (sample_id, read_name, mate) GROUP BY ALL)
SELECT sample_id, contig, pos, ref, alt, count(*) AS n_support, n_covering
FROM gaps JOIN covering USING (sample_id, contig, pos) GROUP BY ALL"""

SNP_CALLS = f"WITH {_CALLING_CTES} SELECT sample_id, contig, pos, ref, alt, gt, qual, ad_ref, ad_alt, dp FROM calls"

SITE_METRICS = f"""
WITH {_CALLING_CTES}
SELECT sample_id, contig, pos, a AS ref_forward, b AS ref_reverse, c AS alt_forward, d AS alt_reverse, qd, mq, fs, sor
FROM measured"""

SITE_RANK_SUMS = f"""
WITH {_CALLING_CTES}
SELECT sample_id, contig, pos, ad_ref AS n_ref, ad_alt AS n_alt, mq_rank_sum, read_pos_rank_sum FROM measured"""

COVERAGE_AWARE_GENOTYPES = f"""
WITH {_CALLING_CTES},
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT sample_id) FROM alignments)) AS sample_id
    FROM (SELECT DISTINCT contig, pos, ref, alt FROM calls)),
seen AS (
    SELECT contig, pos, ref, alt, sample_id, count(*) FILTER (base = ref) AS ad_ref,
        count(*) FILTER (base = alt) AS ad_alt, count(base) AS dp
    FROM grid LEFT JOIN evidence USING (sample_id, contig, pos, ref) GROUP BY ALL)
SELECT contig, pos, s.ref, s.alt, sample_id,
    CASE WHEN own.alt = s.alt THEN own.gt WHEN own.alt IS NOT NULL OR s.ad_ref = 0 THEN './.' ELSE '0/0' END AS gt,
    s.ad_ref, s.ad_alt, s.dp
FROM seen s LEFT JOIN calls own USING (sample_id, contig, pos)"""

RECALIBRATION_TABLE = (
    f"WITH {_CALLING_CTES}, {_RECALIBRATION.format(reads='reads')} SELECT * FROM errors"
)

RECALIBRATED_QUALITIES = f"""
WITH {_CALLING_CTES}, {_RECALIBRATION.format(reads="reads")}
SELECT sample_id, read_name, mate, qual, n_changed FROM recalibrated"""

RECALIBRATED_CALLS = f"""
WITH {READS}, {GENOME_BASES}, {DEDUPLICATED}, {_CALLING_PASS.format(p="", reads="deduplicated")},
{_RECALIBRATION.format(reads="deduplicated")}, {_CALLING_PASS.format(p="second_", reads="recalibrated")}
SELECT sample_id, contig, pos, ref, alt, gt, qual, ad_ref, ad_alt, dp, filters FROM second_labelled"""
