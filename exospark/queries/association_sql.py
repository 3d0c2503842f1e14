"""DuckDB reference SQL for the linkage disequilibrium queries, computed from per-sample dosages."""

from exospark.queries.association import INDEX_SNP
from exospark.queries.cohort_sql import QC_CTES
from exospark.queries.reports_sql import GENES_BY_SITE, REPORTABLE_CTES

_LD_PAIRS = """
numbered AS (
    SELECT contig, chr, pos, snpid, row_number() OVER (PARTITION BY contig ORDER BY pos) AS place,
        list(coalesce(dosage, 0)::DOUBLE ORDER BY sample_id) AS g,
        list(coalesce(dosage * dosage, 0)::DOUBLE ORDER BY sample_id) AS squares,
        list((dosage IS NOT NULL)::DOUBLE ORDER BY sample_id) AS is_called
    FROM controlled JOIN variants USING (contig, chr, pos) GROUP BY contig, chr, pos, snpid),
links AS (
    SELECT *, pow(n * xy - x * y, 2) AS agreement, nullif((n * xx - x * x) * (n * yy - y * y), 0) AS spreads
    FROM (
        SELECT contig, a.chr, a.pos AS pos_a, a.snpid AS snp_a, b.pos AS pos_b, b.snpid AS snp_b,
            list_dot_product(a.is_called, b.is_called) AS n, list_dot_product(a.g, b.g) AS xy,
            list_dot_product(a.g, b.is_called) AS x, list_dot_product(a.squares, b.is_called) AS xx,
            list_dot_product(b.g, a.is_called) AS y, list_dot_product(b.squares, a.is_called) AS yy
        FROM numbered a JOIN numbered b USING (contig)
        WHERE abs(a.pos - b.pos) <= 1000000 AND abs(a.place - b.place) < 99999 AND {condition}))"""

CANDIDATE_LINKAGE = f"""
WITH {QC_CTES}, {_LD_PAIRS.format(condition=f"a.snpid = '{INDEX_SNP}'")}
SELECT chr, pos_a AS bp_a, snp_a, pos_b AS bp_b, coalesce(snp_b, '.') AS snp_b, n::BIGINT AS n_people,
    agreement / spreads AS r2
FROM links"""

LINKED_NEIGHBOURS = f"""
WITH {QC_CTES}, {_LD_PAIRS.format(condition="a.pos < b.pos")}
SELECT contig, pos_a, pos_b, n::BIGINT AS n_people, agreement / spreads AS r2
    FROM links WHERE 5 * agreement >= spreads"""

REGIONAL_ASSOCIATION = f"""
WITH {REPORTABLE_CTES}
SELECT chr, bp_a AS index_pos, pos, snp_b AS snpid, r2, pval, genes
FROM (
    SELECT *, bp_b AS pos,
        'chr' || CASE chr WHEN 23 THEN 'X' WHEN 24 THEN 'Y' WHEN 26 THEN 'MT' ELSE chr::VARCHAR END AS contig
    FROM ({CANDIDATE_LINKAGE}))
LEFT JOIN (SELECT * FROM results WHERE hwepval > 0.05) USING (chr, pos)
LEFT JOIN ({GENES_BY_SITE}) USING (contig, pos)"""
