"""DuckDB SQL equivalents of the cohort queries, computed with one row per genotype."""

CHROMOSOME_CODE = "CASE contig WHEN 'chrX' THEN 23 WHEN 'chrY' THEN 24 WHEN 'chrMT' THEN 26 ELSE contig[4:]::INT END"

PHENOTYPED_CTES = """
phenotyped AS (
    SELECT iid AS sample_id, CASE WHEN severity >= 1 THEN severity END AS severity,
        CASE WHEN sex IN (1, 2) THEN sex END AS pheno_sex, CASE WHEN age >= 0 AND NOT isnan(age) THEN age END AS age
    FROM phenotypes WHERE fid = iid QUALIFY line_no = max(line_no) OVER (PARTITION BY iid))"""

SAMPLE_SHEET_CTES = f"""
{PHENOTYPED_CTES},
listed AS (SELECT * FROM sample_lists WHERE fid = iid
    QUALIFY line_no = max(line_no) OVER (PARTITION BY list_name, iid)),
sheet AS (
    SELECT sample_id, sample_id IN (SELECT iid FROM listed WHERE list_name = 'keep') AS on_keep,
        sample_id IN (SELECT iid FROM listed WHERE list_name = 'remove') AS on_remove,
        sample_id IN (SELECT sample_id FROM phenotyped) AS phenotyped,
        if(sex IN (1, 2), sex, 0) AS sex, severity, pheno_sex, age
    FROM cohort_samples LEFT JOIN phenotyped USING (sample_id)
    LEFT JOIN (SELECT * FROM listed WHERE list_name = 'sex') ON iid = sample_id)"""

DOSAGE_CTES = f"""
{SAMPLE_SHEET_CTES},
alleles AS (
    SELECT contig, pos, column_no, one, two, coalesce(one <= n_alts AND two <= n_alts, false) AS is_called
    FROM (
        SELECT *, try_cast(regexp_extract(gt, '^([0-9]+)[/|]([0-9]+)$', 1) AS INT) AS one,
            try_cast(regexp_extract(gt, '^([0-9]+)[/|]([0-9]+)$', 2) AS INT) AS two
        FROM (
            SELECT contig, pos, len(string_split(alt, ',')) AS n_alts, unnest(genotypes) AS gt,
                generate_subscripts(genotypes, 1) - 1 AS column_no
            FROM cohort_variants))),
commonest AS (
    SELECT contig, pos, number FROM (SELECT *, unnest([one, two]) AS number FROM alleles WHERE is_called)
    WHERE number > 0 GROUP BY contig, pos, number
    QUALIFY row_number() OVER (PARTITION BY contig, pos ORDER BY count(*) DESC, number) = 1),
variants AS (
    SELECT contig, pos, {CHROMOSOME_CODE} AS chr, snpid, ref, coalesce(number, 1) AS alt_no,
        string_split(alt, ',')[alt_no] AS alt
    FROM cohort_variants LEFT JOIN commonest USING (contig, pos)),
calls AS (
    SELECT contig, pos, chr, sheet.*, CASE WHEN is_called AND one IN (0, alt_no) AND two IN (0, alt_no)
        THEN (one > 0)::INT + (two > 0)::INT END AS dosage
    FROM alleles JOIN variants USING (contig, pos) JOIN cohort_samples USING (column_no) JOIN sheet
        USING (sample_id))"""

DOSAGE_TEXT = "string_agg(coalesce(dosage::VARCHAR, '.'), '' ORDER BY sample_id)"

_VARIANT_STATS_CTES = """
counts AS (
    SELECT contig, pos, count(*) AS n_people, count(dosage) AS n_called,
        count(*) FILTER (diploid AND dosage = 0) AS n_hom_ref, count(*) FILTER (diploid AND dosage = 1) AS n_het,
        count(*) FILTER (diploid AND dosage = 2) AS n_hom_alt,
        coalesce(sum(ploidy) FILTER (dosage IS NOT NULL), 0)::BIGINT AS n_alleles, sum(dosage * ploidy / 2) AS n_alt
    FROM (
        SELECT *, NOT (contig = 'chrX' AND sex = 1) AS diploid,
            CASE WHEN contig IN ('chrX', 'chrY') AND sex = 1 THEN 1 WHEN contig = 'chrY' THEN 0 ELSE 2 END AS ploidy
        FROM {calls})
    GROUP BY ALL),
outcomes AS (
    SELECT *, h * ln(2) - lgamma(h + 1) - lgamma((r - h) / 2 + 1) - lgamma(n - (r + h) / 2 + 1) AS weight
    FROM (
        SELECT *, unnest(range(r % 2, r + 1, 2)) AS h
        FROM (SELECT *, n_hom_ref + n_het + n_hom_alt AS n, n_het + 2 * least(n_hom_ref, n_hom_alt) AS r FROM counts))),
balance AS (
    SELECT contig, pos, sum(exp(weight - peak))
        FILTER (weight <= observed + ln(1 + 1e-7)) / sum(exp(weight - peak)) AS p
    FROM (
        SELECT *, max(weight) OVER site AS peak, max(weight) FILTER (h = n_het) OVER site AS observed
        FROM outcomes WINDOW site AS (PARTITION BY contig, pos))
    WHERE contig NOT IN ('chrY', 'chrMT') GROUP BY ALL),
tests AS (
    SELECT *, 1 - n_called / n_people AS missing_rate, 20 * (n_people - n_called) <= n_people AS passes_missing,
        p AS hwe_p, coalesce(p >= 0.001, true) AS passes_hwe, n_alt / nullif(n_alleles, 0) AS alt_freq,
        least(n_alt, n_alleles - n_alt) / nullif(n_alleles, 0) AS maf,
        n_alleles > 0 AND 20 * least(n_alt, n_alleles - n_alt) >= n_alleles AS passes_maf
    FROM counts LEFT JOIN balance USING (contig, pos))"""

# ``last_step`` is the number of the last quality-control step that a sample or variant passes.
QC_CTES = f"""
{DOSAGE_CTES},
person_steps AS (
    SELECT sample_id, CASE WHEN NOT (on_keep AND phenotyped) THEN 0 WHEN on_remove THEN 1
        WHEN 20 * (count(*) - count(dosage)) > count(*) THEN 2 ELSE 6 END AS last_step
    FROM calls GROUP BY sample_id, on_keep, phenotyped, on_remove),
well_called AS (SELECT * FROM calls SEMI JOIN (SELECT * FROM person_steps WHERE last_step = 6) USING (sample_id)),
{_VARIANT_STATS_CTES.format(calls="well_called")},
variant_steps AS (
    SELECT *, CASE WHEN NOT passes_missing THEN 3 WHEN NOT passes_hwe THEN 4 WHEN NOT passes_maf THEN 5 ELSE 6 END
        AS last_step
    FROM tests),
controlled AS (SELECT * FROM well_called SEMI JOIN (SELECT * FROM variant_steps WHERE last_step = 6)
    USING (contig, pos))"""

_INBREEDING_CTES = """
inbreeding AS (
    SELECT sample_id, sheet.sex, count(p) AS n_sites, count(*) FILTER (dosage <> 1) AS n_hom,
        coalesce(sum(1 - 2 * p * (1 - p)), 0) AS expected_hom,
        (n_hom - expected_hom) / nullif(n_sites - expected_hom, 0) AS f
    FROM sheet LEFT JOIN (
        SELECT sample_id, dosage, avg(dosage / 2) OVER (PARTITION BY contig, pos) AS p
        FROM calls WHERE on_keep AND {chromosomes} QUALIFY p > 0 AND p < 1 AND dosage IS NOT NULL) USING (sample_id)
    WHERE on_keep GROUP BY sample_id, sheet.sex)"""

SAMPLE_SHEET = f"WITH {SAMPLE_SHEET_CTES} SELECT * FROM sheet"

GENOTYPE_DOSAGES = f"""
WITH {DOSAGE_CTES}
SELECT contig, pos, ref, alt, concat_ws(':', contig, pos, ref, alt) AS variant_key, {DOSAGE_TEXT} AS dosages
FROM calls JOIN variants USING (contig, pos) GROUP BY ALL"""

SAMPLE_MISSINGNESS = f"""
WITH {DOSAGE_CTES}
SELECT sample_id, count(pos) AS n_variants, count(pos) - count(dosage) AS n_missing,
    n_missing / nullif(n_variants, 0) AS missing_rate, 20 * n_missing <= n_variants AS passes
FROM cohort_samples LEFT JOIN calls USING (sample_id) GROUP BY sample_id"""

CALL_RATE_AND_FREQUENCY = f"""
WITH {DOSAGE_CTES}, {_VARIANT_STATS_CTES.format(calls="calls")}
SELECT contig, pos, missing_rate, passes_missing, n_alleles, alt_freq, maf, passes_maf FROM tests"""

HARDY_WEINBERG = f"""
WITH {DOSAGE_CTES}, {_VARIANT_STATS_CTES.format(calls="calls")}
SELECT contig, pos, n_hom_ref, n_het, n_hom_alt, hwe_p, passes_hwe AS passes FROM tests"""

SEX_CHECK = f"""
WITH {DOSAGE_CTES}, {_INBREEDING_CTES.format(chromosomes="chr = 23")}
SELECT sample_id, sex AS recorded_sex, n_sites, n_hom, f,
    CASE WHEN f < 0.964 THEN 2 WHEN f > 0.969 THEN 1 ELSE 0 END AS imputed_sex,
    CASE WHEN f < 0.2 THEN 2 WHEN f > 0.8 THEN 1 ELSE 0 END AS snp_sex,
    if(snp_sex > 0 AND snp_sex = sex, 'OK', 'PROBLEM') AS status,
    if(snp_sex > 0 AND snp_sex = imputed_sex, 'OK', 'PROBLEM') AS imputed_status
FROM inbreeding"""

HETEROZYGOSITY_OUTLIERS = f"""
WITH {DOSAGE_CTES}, {_INBREEDING_CTES.format(chromosomes="chr < 23")}
SELECT sample_id, n_sites, n_hom, expected_hom, f,
    coalesce(f > avg(f) OVER () + 3 * stddev_samp(f) OVER (), false) AS low_het
FROM inbreeding"""

QC_PASSED_SAMPLES = f"""
WITH {QC_CTES}
SELECT sheet.* FROM sheet JOIN person_steps USING (sample_id) WHERE last_step = 6"""

VARIANT_QC_METRICS = f"""
WITH {QC_CTES}
SELECT contig, pos, chr, snpid, ref, alt, n_called, hwe_p, alt_freq, maf, last_step, dosages
FROM variants JOIN variant_steps USING (contig, pos)
JOIN (SELECT contig, pos, {DOSAGE_TEXT} AS dosages FROM well_called GROUP BY ALL) USING (contig, pos)"""

QC_ATTRITION = f"""
WITH {QC_CTES},
remaining AS (
    SELECT step_no::INT AS step_no, count(DISTINCT sample_id) AS n_people, count(DISTINCT (contig, pos)) AS n_variants,
        count(dosage) / count(*) AS genotyping_rate
    FROM (
        SELECT sample_id, contig, pos, dosage, unnest(range(least(p.last_step, v.last_step) + 1)) AS step_no
        FROM calls JOIN person_steps p USING (sample_id) JOIN variant_steps v USING (contig, pos))
    GROUP BY ALL)
SELECT step_no,
    ['input', 'keep', 'remove', 'sample_missingness', 'variant_missingness', 'hwe', 'maf'][step_no + 1] AS step,
    n_people, n_variants,
    coalesce(lag(n_people + n_variants) OVER (ORDER BY step_no) - n_people - n_variants, 0) AS n_dropped,
    genotyping_rate
FROM remaining"""

# DuckDB has no chi-squared survival function, so this returns the test statistic without a p-value.
VARIANT_CHI_SQUARES = f"""
WITH {QC_CTES}
SELECT contig, pos, a AS n_hom_ref, h AS n_het, b AS n_hom_alt, least(2 * a + h, 2 * b + h) / (2 * (a + h + b)) AS maf,
    coalesce((a + h + b) * pow(4 * a * b - h * h, 2) / nullif(pow(2 * a + h, 2) * pow(2 * b + h, 2), 0), 0) AS chi2
FROM (
    SELECT contig, pos, count(*) FILTER (dosage = 0) AS a, count(*) FILTER (dosage = 1) AS h,
        count(*) FILTER (dosage = 2) AS b
    FROM controlled GROUP BY ALL)"""

RELATIONSHIP_MATRIX = f"""
WITH {QC_CTES},
scaled AS (
    SELECT sample_id, list(coalesce((dosage - 2 * p) / sqrt(2 * p * (1 - p)), 0) ORDER BY contig, pos) AS z,
        list((dosage IS NOT NULL)::DOUBLE ORDER BY contig, pos) AS is_called
    FROM (SELECT *, avg(dosage / 2) OVER (PARTITION BY contig, pos) AS p FROM controlled WHERE chr < 23) GROUP BY ALL)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, list_dot_product(a.is_called, b.is_called)::BIGINT AS n_shared,
    list_dot_product(a.z, b.z) / len(a.z) AS relationship
FROM scaled a JOIN scaled b ON a.sample_id <= b.sample_id"""

QC_PASSED_VARIANTS = f"""
SELECT contig, pos, snpid, ref, alt, n_called, hwe_p, maf, dosages FROM ({VARIANT_QC_METRICS}) WHERE last_step = 6"""

UNRELATED_PEOPLE = f"""
WITH RECURSIVE {QC_CTES},
vectors AS (
    SELECT sample_id, count(*) - count(dosage) AS n_missing,
        list(coalesce(dosage = 0, false)::DOUBLE ORDER BY contig, pos) AS is_ref,
        list(coalesce(dosage = 1, false)::DOUBLE ORDER BY contig, pos) AS is_het,
        list(coalesce(dosage = 2, false)::DOUBLE ORDER BY contig, pos) AS is_alt,
        list((dosage IS NOT NULL)::DOUBLE ORDER BY contig, pos) AS is_called
    FROM controlled WHERE chr < 23 GROUP BY sample_id),
kinships AS (
    SELECT a.sample_id, b.sample_id AS other_id,
        (list_dot_product(a.is_het, b.is_het)
            - 2 * (list_dot_product(a.is_ref, b.is_alt) + list_dot_product(a.is_alt, b.is_ref)))
        / nullif(list_dot_product(a.is_het, b.is_called) + list_dot_product(a.is_called, b.is_het), 0) AS kinship
    FROM vectors a JOIN vectors b ON a.sample_id <> b.sample_id),
members AS (
    SELECT sample_id, count(*) FILTER (kinship > 0.0884) AS n_relatives,
        coalesce(list(other_id) FILTER (kinship > 0.0884), []) AS relatives,
        first(other_id ORDER BY kinship DESC, other_id) FILTER (kinship IS NOT NULL) AS closest_id,
        max(kinship) AS highest, row_number() OVER (ORDER BY n_relatives, max(n_missing), sample_id) AS turn
    FROM person_steps LEFT JOIN vectors USING (sample_id) LEFT JOIN kinships USING (sample_id)
    WHERE last_step = 6 GROUP BY sample_id),
reachable(sample_id, reached) AS (
    SELECT sample_id, sample_id FROM members
    UNION SELECT r.sample_id, unnest(relatives) FROM reachable r JOIN members m ON m.sample_id = reached),
turns(turn, kept_ids) AS (
    SELECT 0::BIGINT, []::VARCHAR[]
    UNION ALL SELECT m.turn, if(list_has_any(kept_ids, relatives), kept_ids, list_append(kept_ids, sample_id))
    FROM turns t JOIN members m ON m.turn = t.turn + 1)
SELECT sample_id, n_relatives, closest_id, highest AS kinship, family_id, list_contains(kept_ids, sample_id) AS kept
FROM members JOIN turns USING (turn)
JOIN (SELECT sample_id, min(reached) AS family_id FROM reachable GROUP BY sample_id) USING (sample_id)"""
