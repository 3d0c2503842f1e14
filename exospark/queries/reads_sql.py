"""DuckDB SQL equivalents of the read queries, computed per base."""

_PAIR_STATUS_CTES = """
pairs AS (
    SELECT *, CASE
        WHEN coalesce(seq1, '') = '' OR coalesce(qual1, '') = '' OR coalesce(seq2, '') = '' OR coalesce(qual2, '') = ''
            THEN 'missing'
        WHEN length(seq1) <> length(qual1) OR length(seq2) <> length(qual2) THEN 'length'
        WHEN regexp_matches(seq1 || seq2, '[^ACGTNacgtn]') THEN 'bad_base'
        WHEN regexp_matches(qual1 || qual2, '[^!-~]') THEN 'bad_quality'
        ELSE 'valid' END AS status
    FROM (SELECT DISTINCT * FROM read_pairs)),
reads AS (
    SELECT sample_id, read_name, 1 AS mate, upper(seq1) AS seq, qual1 AS qual FROM pairs WHERE status = 'valid'
    UNION ALL
    SELECT sample_id, read_name, 2, upper(seq2), qual2 FROM pairs WHERE status = 'valid')"""

_KMER_CTES = """
codes(code, allowed) AS (VALUES
    ('A', 'A'), ('C', 'C'), ('G', 'G'), ('T', 'T'), ('R', 'AG'), ('Y', 'CT'), ('S', 'CG'), ('W', 'AT'), ('K', 'GT'),
    ('M', 'AC'), ('B', 'CGT'), ('D', 'AGT'), ('H', 'ACT'), ('V', 'ACG'), ('N', 'ACGT')),
strands AS (
    SELECT contaminant, unnest([upper(seq), reverse(translate(upper(seq), 'ACGTRYKMBDHV', 'TGCAYRMKVHDB'))]) AS strand
    FROM contaminants),
stretches AS (
    SELECT contaminant, unnest([strand[i:i + 22] FOR i IN range(1, length(strand) - 21)]) AS stretch FROM strands
    UNION
    SELECT contaminant, unnest([strand[:k] FOR k IN range(11, least(length(strand), 22) + 1)]) FROM strands),
readings(contaminant, done, todo) AS (
    SELECT contaminant, '', stretch FROM stretches
    UNION ALL
    SELECT contaminant, done || unnest(string_split(allowed, '')), todo[2:] FROM readings JOIN codes ON code = todo[1]),
kmers AS (
    SELECT kmer, min(contaminant) AS contaminant
    FROM (
        SELECT contaminant, done[:i - 1] || unnest(['A', 'C', 'G', 'T']) || done[i + 1:] AS kmer
        FROM (SELECT *, unnest(range(1, length(done) + 1)) AS i FROM readings WHERE todo = ''))
    GROUP BY kmer)"""

_ADAPTER_TRIM_CTES = """
matches AS (
    SELECT sample_id, read_name, mate, min(i) - 1 AS clean, arg_min(contaminant, i) AS contaminant
    FROM (SELECT *, unnest(range(1, length(seq) + 1)) AS i FROM reads) JOIN kmers ON kmer = substr(seq, i, 23)
    GROUP BY ALL),
without_adapters AS (
    SELECT sample_id, read_name, mate, left(seq, coalesce(clean, length(seq))) AS seq,
        left(qual, coalesce(clean, length(qual))) AS qual,
        coalesce(length(reads.seq) - clean, 0)::INT AS bases_cut, contaminant
    FROM reads LEFT JOIN matches USING (sample_id, read_name, mate))"""

_OVERLAP_TRIM_CTES = """
insert_sizes AS (
    SELECT sample_id, read_name, size,
        hamming(replace(left(one, size), 'N', '?'), reverse(translate(left(two, size), 'ACGT', 'TGCA'))) AS mismatches
    FROM (
        SELECT sample_id, read_name, a.seq AS one, b.seq AS two,
            unnest(range(8, least(length(a.seq), length(b.seq)) + 1)) AS size
        FROM {reads} a JOIN {reads} b USING (sample_id, read_name) WHERE a.mate = 1 AND b.mate = 2)),
inserts AS (
    SELECT * FROM insert_sizes WHERE 20 * mismatches <= size
    QUALIFY row_number() OVER (PARTITION BY sample_id, read_name ORDER BY mismatches / size, size DESC) = 1),
without_read_through AS (
    SELECT sample_id, read_name, mate, size, mismatches,
        left(seq, coalesce(size, length(seq))) AS seq, left(qual, coalesce(size, length(qual))) AS qual
    FROM {reads} LEFT JOIN inserts USING (sample_id, read_name))"""

_QUALITY_TRIM_CTES = """
prefix_scores AS (
    SELECT sample_id, read_name, mate, i,
        sum(CASE WHEN i = 0 THEN 0 ELSE 3162278 - round(pow(10, 9 - (ascii(qual[i]) - 33) / 10))::BIGINT END)
            OVER (PARTITION BY sample_id, read_name, mate ORDER BY i) AS total
    FROM (SELECT *, unnest(range(length(qual) + 1)) AS i FROM {reads})),
stretch_ends AS (
    SELECT *, min(struct_pack(total, i)) OVER (PARTITION BY sample_id, read_name, mate ORDER BY i) AS low
    FROM prefix_scores),
best_stretches AS (
    SELECT sample_id, read_name, mate, low.i::INT AS left_cut,
        substr(seq, low.i + 1, i - low.i) AS seq, substr(qual, low.i + 1, i - low.i) AS qual,
        min(i - low.i) OVER (PARTITION BY sample_id, read_name) >= 80 AS pair_kept
    FROM {reads} JOIN (
        SELECT * FROM stretch_ends
        QUALIFY row_number() OVER (
            PARTITION BY sample_id, read_name, mate ORDER BY total - low.total DESC, i - low.i DESC, i) = 1
    ) USING (sample_id, read_name, mate))"""

_CLEANING_CTES = f"""{_PAIR_STATUS_CTES}, {_KMER_CTES}, {_ADAPTER_TRIM_CTES}, {_OVERLAP_TRIM_CTES.format(reads="without_adapters")},
{_QUALITY_TRIM_CTES.format(reads="without_read_through")}"""

PAIR_STATUS = f"""
WITH {_PAIR_STATUS_CTES}
SELECT sample_id, read_name, status,
    coalesce(length(seq1), 0)::INT AS length1, coalesce(length(seq2), 0)::INT AS length2
FROM pairs"""

CONTAMINANT_KMERS = f"WITH RECURSIVE {_KMER_CTES} SELECT kmer, length(kmer)::INT AS k, contaminant FROM kmers"

ADAPTER_TRIM = f"WITH RECURSIVE {_PAIR_STATUS_CTES}, {_KMER_CTES}, {_ADAPTER_TRIM_CTES} SELECT * FROM without_adapters"

OVERLAP_TRIM = f"""
WITH {_PAIR_STATUS_CTES}, {_OVERLAP_TRIM_CTES.format(reads="reads")}
SELECT sample_id, read_name, size::INT AS insert_size, mismatches::INT AS mismatches,
    (max(length(seq)) FILTER (mate = 1))::INT AS length1, (max(length(seq)) FILTER (mate = 2))::INT AS length2
FROM without_read_through GROUP BY ALL"""

QUALITY_TRIM = f"WITH {_PAIR_STATUS_CTES}, {_QUALITY_TRIM_CTES.format(reads='reads')} SELECT * FROM best_stretches"

CONTAMINANT_STATS = f"""
SELECT sample_id, contaminant, count(*) AS n_reads, sum(bases_cut)::BIGINT AS bases_cut,
    count(*) / sum(count(*)) OVER (PARTITION BY sample_id) AS share
FROM ({ADAPTER_TRIM}) GROUP BY sample_id, contaminant
QUALIFY contaminant IS NOT NULL"""

CLEANED_PAIRS = f"""
WITH RECURSIVE {_CLEANING_CTES}
SELECT sample_id, read_name, a.seq AS seq1, a.qual AS qual1, b.seq AS seq2, b.qual AS qual2
FROM best_stretches a JOIN best_stretches b USING (sample_id, read_name)
WHERE a.mate = 1 AND b.mate = 2 AND a.pair_kept"""

TRIM_SUMMARY = f"""
WITH RECURSIVE {_CLEANING_CTES},
sizes AS (
    SELECT sample_id, read_name, pair_kept, sum(length(r.seq)) AS raw, sum(length(a.seq)) AS after_adapter,
        sum(length(o.seq)) AS after_overlap, sum(length(q.seq)) AS after_quality
    FROM reads r JOIN without_adapters a USING (sample_id, read_name, mate)
        JOIN without_read_through o USING (sample_id, read_name, mate)
        JOIN best_stretches q USING (sample_id, read_name, mate)
    GROUP BY ALL)
SELECT sample_id, count(*) FILTER (status <> 'valid') AS pairs_invalid, count(raw) AS pairs_in,
    coalesce(sum(raw), 0)::BIGINT AS bases_in,
    coalesce(sum(raw - after_adapter), 0)::BIGINT AS bases_adapter,
    coalesce(sum(after_adapter - after_overlap), 0)::BIGINT AS bases_overlap,
    coalesce(sum(after_overlap - after_quality), 0)::BIGINT AS bases_quality,
    coalesce(sum(after_quality) FILTER (NOT pair_kept), 0)::BIGINT AS bases_short,
    count(*) FILTER (pair_kept) AS pairs_out, coalesce(sum(after_quality) FILTER (pair_kept), 0)::BIGINT AS bases_out
FROM pairs LEFT JOIN sizes USING (sample_id, read_name) GROUP BY sample_id"""

BASE_HISTOGRAM = f"""
WITH {_PAIR_STATUS_CTES}
SELECT sample_id, mate, i::INT AS "cycle", count(*) AS n_bases,
    avg((seq[i] = 'A')::INT) AS frac_a, avg((seq[i] = 'C')::INT) AS frac_c, avg((seq[i] = 'G')::INT) AS frac_g,
    avg((seq[i] = 'T')::INT) AS frac_t, avg((seq[i] = 'N')::INT) AS frac_n
FROM (SELECT *, unnest(range(1, length(seq) + 1)) AS i FROM reads) GROUP BY ALL"""

# With at most two mismatches, at least one of a read's first three 16-base seeds matches exactly.
READ_PLACEMENTS = f"""
WITH RECURSIVE {_CLEANING_CTES},
cleaned AS (SELECT * FROM best_stretches WHERE pair_kept),
tiles AS (
    SELECT contig, tile_start, length(seq) AS width, string_agg(upper(seq), '') OVER (
        PARTITION BY contig ORDER BY tile_start
        RANGE BETWEEN CURRENT ROW AND (SELECT 250 + max(length(seq)) FROM reads) FOLLOWING) AS onward
    FROM genome_tiles),
positions AS (SELECT *, unnest(range(1, width + 1)) AS i FROM tiles),
oriented AS (
    SELECT DISTINCT seq, unnest(['+', '-']) AS strand, unnest([seq, reverse(translate(seq, 'ACGT', 'TGCA'))]) AS bases
    FROM cleaned),
candidates AS (
    SELECT DISTINCT seq, strand, bases, contig, genome_pos - skipped AS pos
    FROM (SELECT *, unnest([0, 16, 32]) AS skipped FROM oriented)
    JOIN (SELECT contig, tile_start + i AS genome_pos, substr(onward, i, 16) AS seed FROM positions)
        ON seed = substr(bases, skipped + 1, 16)),
placements AS (
    SELECT *, hamming(replace(bases, 'N', '?'), rpad(under, length(bases)::INT, '-')) AS mismatches
    FROM (
        SELECT c.*, substr(onward, pos - tile_start, length(bases)) AS under
        FROM candidates c JOIN tiles t ON c.contig = t.contig AND tile_start = (pos - 1) // 250 * 250 AND pos > 0)
    WHERE length(under) = length(bases)),
best AS (
    SELECT *, count(*) OVER (PARTITION BY seq, mismatches) AS n_best FROM placements WHERE mismatches <= 2
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY mismatches, contig, pos, strand) = 1)
SELECT sample_id, read_name, mate, coalesce(n_best, 0) AS n_best, mismatches::INT AS mismatches, contig, pos, strand
FROM cleaned LEFT JOIN best USING (seq)"""
