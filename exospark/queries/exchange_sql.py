"""DuckDB SQL for the expected result of each export round trip, computed directly from the source tables."""

from exospark.queries.cohort_sql import DOSAGE_TEXT, DOSAGE_CTES, SAMPLE_SHEET_CTES

GENOME_TILES = """
SELECT contig, tile_start // 1000 * 1000 AS tile_start, upper(string_agg(seq, '' ORDER BY t.tile_start)) AS seq,
    sum(length(regexp_replace(t.seq, '[A-Z]', '', 'g')))::INT AS n_masked,
    sum(length(regexp_replace(t.seq, '[^Nn]', '', 'g')))::INT AS n_unknown
FROM genome_tiles t GROUP BY 1, 2"""

SAM_RECORDS = "SELECT DISTINCT * REPLACE (sample_id AS read_group) FROM alignments"

FILTERED_COHORT = f"""
WITH {SAMPLE_SHEET_CTES},
kept AS (SELECT list(column_no ORDER BY sample_id) AS places FROM cohort_samples JOIN sheet
    USING (sample_id) WHERE on_keep)
SELECT contig, pos, nullif(snpid, '.') AS snpid, ref, alt, qual, nullif(filters, '.') AS filters,
    nullif(info, '.') AS info,
    array_to_string([coalesce(genotypes[place + 1], '.') FOR place IN places], ',') AS genotypes
FROM (SELECT *, (SELECT places FROM kept) AS places FROM cohort_variants)"""

PED_ALLELES = f"""
WITH {DOSAGE_CTES}
SELECT sample_id, chr, sex, count(*) AS n_variants,
    string_agg(coalesce([ref || ref, ref || alt, alt || alt][dosage + 1], '00'), '' ORDER BY pos) AS alleles
FROM calls JOIN variants USING (contig, chr, pos) WHERE on_keep GROUP BY ALL"""

PACKED_GENOTYPES = f"""
WITH {DOSAGE_CTES},
kept AS (SELECT *, row_number() OVER (PARTITION BY contig, pos ORDER BY sample_id) - 1 AS place
    FROM calls WHERE on_keep),
bytes AS (
    SELECT contig, pos, place // 4 AS byte_no, sum(coalesce([3, 2, 0][dosage + 1], 1) << 2 * (place % 4))::INT AS byte
    FROM kept GROUP BY ALL)
SELECT chr, pos, coalesce(snpid, '.') AS snpid, alt AS allele1, ref AS allele2, packed, dosages
FROM variants
JOIN (SELECT contig, pos, string_agg(printf('%02x', byte), '' ORDER BY byte_no) AS packed FROM bytes GROUP BY ALL)
    USING (contig, pos)
JOIN (SELECT contig, pos, {DOSAGE_TEXT} AS dosages FROM kept GROUP BY ALL) USING (contig, pos)"""

FOLLOW_UP_RECORDS = """
SELECT contig, pos, nullif(snpid, '.') AS snpid, ref, alt, qual, nullif(filters, '.') AS filters,
    nullif(info, '.') AS info, array_to_string(genotypes, ',') AS genotypes
FROM cohort_variants WHERE contig = 'chr3' OR contig = 'chrX' AND pos BETWEEN 10001 AND 2781479"""
