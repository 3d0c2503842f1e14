"""DuckDB reference SQL for the expected state of the streams and incremental cohort after all input is processed."""

from exospark.queries.alignments_sql import READS
from exospark.queries.arrivals import FIRST_FREEZE
from exospark.queries.calls_sql import MERGED_COHORT, RECORDS
from exospark.queries.reads_sql import CLEANED_PAIRS, PAIR_STATUS

TRIM_TOTALS = f"""
SELECT sample_id, make_timestamp(epoch_us(sequenced_at))::DATE AS run_day, count(*) AS pairs_seen,
    count(*) FILTER (status <> 'valid') AS pairs_invalid, count(seq1) AS pairs_out,
    coalesce(sum(length(seq1) + length(seq2)), 0)::BIGINT AS bases_out
FROM (SELECT DISTINCT sample_id, read_name, sequenced_at FROM read_pairs)
JOIN ({PAIR_STATUS}) USING (sample_id, read_name) LEFT JOIN ({CLEANED_PAIRS}) USING (sample_id, read_name)
GROUP BY ALL"""

CURRENT_CALLS = """
SELECT sample_id, contig, pos, ref, alt, gt, qual, dp, info, called_at, count(*) OVER site AS n_versions
FROM (SELECT DISTINCT * FROM sample_calls)
WINDOW site AS (PARTITION BY sample_id, contig, pos, ref)
QUALIFY called_at = max(called_at) OVER site"""

DAILY_FILTER_COUNTS = f"""
WITH {RECORDS}
SELECT make_timestamp(epoch_us(called_at))::DATE AS call_day, label, count(*) AS n_records,
    count(DISTINCT sample_id) AS n_samples
FROM (SELECT *, unnest(string_split(filters, ';')) AS label FROM records WHERE is_snp) GROUP BY ALL"""

COVERAGE_BINS = f"""
WITH {READS}
SELECT sample_id, contig, (pos - 1) // 1000 * 1000 AS bin_start, count(DISTINCT (read_name, mate)) AS n_reads,
    count(*) AS aligned_bases
FROM aligned_bases GROUP BY ALL"""

COHORT_CHANGES = f"""
WITH {RECORDS},
frozen AS (
    SELECT * FROM records WHERE epoch(called_at) < {FIRST_FREEZE.timestamp()}
    QUALIFY called_at = max(called_at) OVER (PARTITION BY sample_id, contig, pos, ref)),
earlier AS (
    SELECT contig, pos, ref, array_to_string(list_sort(list_distinct(flatten(list(alts)))), ',') AS earlier_alt
    FROM frozen WHERE is_snp GROUP BY contig, pos, ref)
SELECT * EXCLUDE (earlier_alt),
    CASE WHEN earlier_alt = alt THEN 'alleles_same' WHEN earlier_alt <> alt THEN 'alleles_changed' ELSE 'new_site' END
        AS change
FROM ({MERGED_COHORT}) LEFT JOIN earlier USING (contig, pos, ref)"""
