"""Schemas of the study's tables.

``pos`` is 1-based; start/end intervals are 0-based and half-open. Base qualities are Phred+33 encoded strings.
"""

PAIRS = "sample_id string, read_name string, seq1 string, qual1 string, seq2 string, qual2 string"

READ_PAIRS = f"{PAIRS}, sequenced_at timestamp"

CONTAMINANTS = "contaminant string, collection string, seq string"

GENOME_TILES = "contig string, tile_start bigint, seq string"

ALIGNMENTS = """
    sample_id string, read_name string, mate int, read_group string, flag int, contig string, pos bigint,
    mapq int, cigar string, mate_contig string, mate_pos bigint, tlen bigint, seq string, qual string"""

SAMPLE_CALLS = """
    sample_id string, contig string, pos bigint, ref string, alt string, qual double, info string,
    gt string, ad array<int>, dp int, gq int, called_at timestamp"""

KNOWN_VARIANTS = """
    catalogue string, contig string, pos bigint, variant_id string, ref string, alt string,
    significance string"""

TRANSCRIPTS = """
    transcript_id string, gene string, gene_id string, biotype string, contig string, strand string,
    cds_start bigint, cds_end bigint, exons array<struct<exon_start: bigint, exon_end: bigint>>"""

SITES = "contig string, pos bigint, snpid string, ref string, alt string, qual double, filters string, info string"

COHORT_VARIANTS = f"{SITES}, genotypes array<string>"

COHORT_SAMPLES = "sample_id string, column_no bigint"

SAMPLE_LISTS = "line_no bigint, list_name string, fid string, iid string, sex int"

PHENOTYPES = "line_no bigint, fid string, iid string, severity int, sex int, age double"

ASSOC_RESULTS = "chr int, pos bigint, snpid string, maf double, hwepval double, effect double, pval double"

TABLES = {
    "read_pairs": READ_PAIRS,
    "deep_read_pairs": READ_PAIRS,
    "contaminants": CONTAMINANTS,
    "genome_tiles": GENOME_TILES,
    "alignments": ALIGNMENTS,
    "sample_calls": SAMPLE_CALLS,
    "known_variants": KNOWN_VARIANTS,
    "transcripts": TRANSCRIPTS,
    "cohort_variants": COHORT_VARIANTS,
    "cohort_samples": COHORT_SAMPLES,
    "sample_lists": SAMPLE_LISTS,
    "phenotypes": PHENOTYPES,
    "assoc_results": ASSOC_RESULTS,
}
