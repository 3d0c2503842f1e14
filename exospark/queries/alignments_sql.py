"""DuckDB reference SQL for the alignment queries, computed per base."""

READS = """
reads AS (
    SELECT *, flag & 4 = 0 AND contig IS NOT NULL AND pos IS NOT NULL AND cigar IS NOT NULL AS mapped,
        flag & 16 > 0 AS is_reverse
    FROM (SELECT DISTINCT * FROM alignments)),
operations AS (
    SELECT *, item[-1] AS op, item[:-2]::INT AS op_length,
        op_length * contains('M=XIS', op)::INT AS on_read, op_length * contains('M=XDN', op)::INT AS on_genome
    FROM (
        SELECT sample_id, read_name, mate, contig, pos, unnest(items) AS item, generate_subscripts(items, 1) AS op_no
        FROM (SELECT *, regexp_extract_all(cigar, '[0-9]+.') AS items FROM reads WHERE mapped))),
blocks AS (
    SELECT sample_id, read_name, mate, op_no::INT AS op_no, op, op_length, contig,
        (sum(on_read) OVER along - on_read)::INT AS read_start,
        (pos - 1 + sum(on_genome) OVER along - on_genome)::BIGINT AS genome_start,
        (pos - 1 + sum(on_genome) OVER along)::BIGINT AS genome_end,
        contains('M=X', op) AS covers, lag(op) OVER along AS op_before, lead(op) OVER along AS op_after
    FROM operations WINDOW along AS (PARTITION BY sample_id, read_name, mate ORDER BY op_no)),
aligned_bases AS (
    SELECT sample_id, read_name, mate, contig, genome_start + i AS pos, read_start + i AS place
    FROM (SELECT *, unnest(range(1, op_length + 1)) AS i FROM blocks WHERE covers))"""

GENOME_BASES = """
genome AS (
    SELECT contig, tile_start + i AS pos, upper(seq[i]) AS ref
    FROM (SELECT *, unnest(range(1, length(seq) + 1)) AS i FROM genome_tiles))"""

DEDUPLICATED = """
spans AS (
    SELECT sample_id, read_name, mate, min(genome_start) AS genome_start, max(genome_end) AS genome_end
    FROM blocks GROUP BY ALL),
fragments AS (
    SELECT sample_id, read_name, max(genome_end) - min(genome_start) AS size,
        row_number() OVER (
            PARTITION BY sample_id, contig, min(genome_start), max(genome_end)
            ORDER BY sum(mapq) DESC, sum(list_sum([ascii(q) - 33 FOR q IN string_split(qual, '')])) DESC, read_name
        ) > 1 AS is_duplicate
    FROM reads JOIN spans USING (sample_id, read_name, mate)
    GROUP BY sample_id, read_name, contig HAVING count(*) = 2),
deduplicated AS (
    SELECT * FROM reads ANTI JOIN (SELECT * FROM fragments WHERE is_duplicate) USING (sample_id, read_name))"""

_DEPTHS = "depths AS (SELECT sample_id, contig, pos, count(*) AS depth FROM aligned_bases GROUP BY ALL)"

NORMALIZED_CONTIG = "regexp_replace(regexp_replace(contig, '^chr', ''), '^M$', 'MT')"

ALIGNED_BLOCKS = f"WITH {READS} SELECT * EXCLUDE (op_before, op_after) FROM blocks"

SCAFFOLD_STATS = f"""
WITH {READS}
SELECT sample_id, contig,
    count(*) FILTER (mapq > 3) AS unambiguous_reads, sum(length(seq) * (mapq > 3)::INT)::BIGINT AS unambiguous_bases,
    unambiguous_reads / total AS unambiguous_share,
    count(*) FILTER (mapq <= 3) AS ambiguous_reads, sum(length(seq) * (mapq <= 3)::INT)::BIGINT AS ambiguous_bases,
    ambiguous_reads / total AS ambiguous_share
FROM (SELECT *, count(*) OVER (PARTITION BY sample_id) AS total FROM reads)
WHERE mapped GROUP BY sample_id, contig, total"""

MATCH_HISTOGRAM = f"""
WITH {READS}, {GENOME_BASES},
kinds AS (
    SELECT sample_id, mate, if(is_reverse, length(seq) + 1 - read_start - i, read_start + i)::INT AS "cycle",
        CASE WHEN NOT covers THEN op WHEN 'N' IN (seq[read_start + i], ref) THEN 'N'
            WHEN seq[read_start + i] = ref THEN '=' ELSE 'X' END AS kind,
        coalesce(i = op_length AND op_after = 'D', false) AS before_deletion
    FROM (SELECT *, unnest(range(1, op_length + 1)) AS i FROM blocks WHERE contains('M=XIS', op)) b
    JOIN reads USING (sample_id, read_name, mate)
    LEFT JOIN genome g ON g.contig = b.contig AND g.pos = genome_start + i)
SELECT sample_id, mate, "cycle", count(*) AS n_bases, avg((kind = '=')::INT) AS match_rate,
    avg((kind = 'X')::INT) AS sub_rate, avg((kind = 'I')::INT) AS ins_rate, avg((kind = 'N')::INT) AS unknown_rate,
    avg((kind = 'S')::INT) AS clip_rate, avg(before_deletion::INT) AS del_rate
FROM kinds GROUP BY ALL"""

ALIGNMENT_SUMMARY = f"""
WITH {READS}, {DEDUPLICATED}
SELECT sample_id, n_reads, n_mapped, count(size) AS n_pairs, count(*) FILTER (is_duplicate) AS n_duplicate_pairs,
    avg(is_duplicate::INT) AS duplicate_rate, median(size)::DOUBLE AS median_insert
FROM (SELECT sample_id, count(*) AS n_reads, count(*) FILTER (mapped) AS n_mapped FROM reads GROUP BY ALL)
LEFT JOIN fragments USING (sample_id) GROUP BY ALL"""

COORDINATE_ORDER = """
SELECT sample_id,
    row_number() OVER (
        PARTITION BY sample_id
        ORDER BY CASE WHEN placed THEN (coalesce(contig_no, 99), contig, pos) END NULLS LAST, read_name, mate
    ) AS sort_no,
    read_name, mate, contig, pos
FROM (
    SELECT DISTINCT *, contig IS NOT NULL AND pos IS NOT NULL AS placed,
        list_position(['chr' || n FOR n IN range(1, 23)] || ['chrX', 'chrY', 'chrM'], contig) AS contig_no
    FROM alignments)"""

BASE_DEPTHS = f"WITH {READS}, {_DEPTHS} SELECT * FROM depths"

COVERAGE_RUNS = f"""
SELECT sample_id, contig, min(pos) - 1 AS run_start, max(pos) AS run_end, depth
FROM (SELECT *, pos - row_number() OVER (PARTITION BY sample_id, contig, depth ORDER BY pos) AS run
    FROM ({BASE_DEPTHS}))
GROUP BY sample_id, contig, depth, run"""

EXON_COVERAGE = f"""
WITH {READS}, {_DEPTHS},
targets AS (
    SELECT DISTINCT gene_id, {NORMALIZED_CONTIG} AS contig, unnest(range(exon.exon_start + 1, exon.exon_end + 1)) AS pos
    FROM (SELECT *, unnest(exons) AS exon FROM transcripts))
SELECT sample_id, gene_id, count(*) AS target_bases, count(depth) AS bases_1x,
    count(*) FILTER (depth >= 10) AS bases_10x, avg(coalesce(depth, 0)) AS mean_depth
FROM (SELECT *, unnest((SELECT list(DISTINCT sample_id) FROM alignments)) AS sample_id FROM targets)
LEFT JOIN (SELECT * REPLACE ({NORMALIZED_CONTIG} AS contig) FROM depths) USING (sample_id, contig, pos)
GROUP BY ALL"""

READS_IN_REGIONS = f"""
WITH {READS}, {DEDUPLICATED},
regions(contig, low, high) AS (VALUES ('chr1', 0, 2000000), ('chr3', 1000, 1000000), ('chrM', 1150, 1250))
SELECT sample_id, read_name, mate, contig, genome_start, genome_end, mapq, cigar
FROM reads JOIN spans USING (sample_id, read_name, mate) JOIN regions USING (contig)
WHERE greatest(genome_start, low) < least(genome_end, high)"""
