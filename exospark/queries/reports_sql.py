"""DuckDB SQL equivalents of the association result reports."""

REPORTABLE_CTES = """
results AS (
    SELECT DISTINCT chr, pos, snpid, if(isnan(maf), NULL, maf) AS maf, if(isnan(hwepval), NULL, hwepval) AS hwepval,
        if(isnan(effect), NULL, effect) AS effect, if(isnan(pval), NULL, pval) AS pval
    FROM assoc_results),
reportable AS (
    SELECT *, 'chr' || chr AS contig, row_number() OVER (ORDER BY pval NULLS LAST, chr, pos) AS place
    FROM results WHERE hwepval > 0.05 AND chr < 23)"""

ANNOTATION_CTES = """
annotated AS (
    SELECT * EXCLUDE (genotypes), coalesce(nullif(regexp_extract(info, '(^|;)ANN=([^;]*)', 2), ''), '.') AS ann
    FROM cohort_variants),
entries AS (
    SELECT contig, pos, if(f IS NULL, 0, n)::INT AS entry_no, ref, alt, f[1] AS allele, f[2] AS effect, f[3] AS impact,
        f[4] AS gene, f[5] AS gene_id, f[6] AS feature, f[7] AS feature_id, f[8] AS biotype, f[9] AS exon_rank,
        f[10] AS hgvs_c, f[11] AS hgvs_p, f[12] AS cdna_pos_len, f[13] AS cds_pos_len, f[14] AS aa_pos_len,
        f[15] AS distance, f[16] AS errors
    FROM (
        SELECT contig, pos, ref, alt, string_split(unnest(items), '|') AS f, generate_subscripts(items, 1) AS n
        FROM (SELECT *, if(ann = '.', [NULL], string_split(ann, ',')) AS items FROM annotated)))"""

REPORTABLE_RESULTS = f"WITH {REPORTABLE_CTES} SELECT * FROM reportable"

MANHATTAN_POINTS = f"""
WITH {REPORTABLE_CTES},
tested AS (SELECT * FROM reportable WHERE pval IS NOT NULL),
bands AS (
    SELECT chr, sum(max(pos)) OVER (ORDER BY chr) - max(pos) AS lower_bases, row_number() OVER (ORDER BY chr) AS band
    FROM tested GROUP BY chr)
SELECT chr, pos, snpid, (pos + lower_bases)::BIGINT AS genome_pos, -log10(nullif(pval, 0)) AS neg_log10_p,
    if(band % 2 = 1, 'blue', 'gray') AS colour,
    CASE WHEN pval < 5e-8 THEN 'genomewide' WHEN pval < 1e-5 THEN 'suggestive' ELSE 'none' END AS tier
FROM tested JOIN bands USING (chr)"""

QQ_POINTS = f"""
WITH {REPORTABLE_CTES}
SELECT point_no, chr, pos, -log10(pval) AS observed, -log10((point_no - a) / (n + 1 - 2 * a)) AS expected
FROM (
    SELECT *, row_number() OVER (ORDER BY place) AS point_no, count(*) OVER () AS n, if(n <= 10, 3 / 8, 1 / 2) AS a
    FROM reportable WHERE pval > 0 AND pval < 1)"""

POSITION_LISTS = f"""
WITH {REPORTABLE_CTES}
SELECT 'all' AS list_name, place AS line_no, contig, pos FROM reportable
UNION ALL
SELECT 'significant', row_number() OVER (ORDER BY place), contig, pos FROM reportable WHERE pval < 0.05"""

SIGNIFICANT_RECORDS = f"""
WITH {REPORTABLE_CTES}, {ANNOTATION_CTES}
SELECT contig, pos, ref, alt, ann FROM annotated JOIN reportable USING (contig, pos) WHERE pval < 0.05"""

ANNOTATION_ENTRIES = f"WITH {ANNOTATION_CTES} SELECT * FROM entries"

GENES_BY_SITE = f"""
SELECT contig, pos, string_agg(DISTINCT gene, ',' ORDER BY gene) AS genes
FROM ({ANNOTATION_ENTRIES}) WHERE gene <> '' GROUP BY ALL"""

VARIANT_GENE_REPORT = f"""
WITH {REPORTABLE_CTES}, {ANNOTATION_CTES}
SELECT DISTINCT contig, pos, snpid, ref, alt, qual, filters, allele AS effect_allele, effect, impact, gene, gene_id,
    feature, biotype
FROM annotated JOIN entries USING (contig, pos, ref, alt) SEMI JOIN reportable USING (contig, pos)"""

GENE_ASSOCIATION_SUMMARY = f"""
WITH {REPORTABLE_CTES}, {ANNOTATION_CTES}
SELECT gene_id, count(DISTINCT place) AS n_snps, count(DISTINCT place) FILTER (pval < 0.05) AS n_nominal,
    min(pval) AS best_pval, arg_min(chr, place) AS best_chr, arg_min(pos, place) AS best_pos,
    ['HIGH', 'MODERATE', 'LOW', 'MODIFIER'][min(list_position(['HIGH', 'MODERATE', 'LOW', 'MODIFIER'], impact))]
        AS top_impact
FROM entries JOIN reportable USING (contig, pos) WHERE gene_id <> '' AND pval IS NOT NULL GROUP BY gene_id"""
