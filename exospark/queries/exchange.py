"""Round-trip exports to standard genomics file formats. Each query writes the files and reads them back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from exospark.functions.expressions import aggregate_by
from exospark.operators.alignments import PAIR_KEY
from exospark.operators.genome import contig_lengths
from exospark.operators.genotypes import SITE_COLUMNS, select_samples
from exospark.plans.ingest import ingest_fasta, ingest_fastq
from exospark.queries.calls import GENOTYPE_LIST
from exospark.runtime import materialize, new_scratch_path, run_concurrently
from exospark.sources import fasta, fastq, indexed_vcf, packed, ped, sam, tabix, vcf
from exospark.sources.stores import Region
from exospark.sources.tables import StudyTables

# The chromosome of the candidate SNP, and the first pseudoautosomal region of X.
FOLLOW_UP_REGIONS = (
    Region("chr3", 0, tabix.MAX_POSITION),
    Region("chrX", 10_000, 2_781_479),
)


def pair_status(spark: SparkSession, fastq_path: str) -> DataFrame:
    """Ingest a folder of FASTQ files and return each read pair's status and mate lengths."""
    return ingest_fastq(spark, fastq_path, new_scratch_path(spark, "pairs")).selectExpr(
        *PAIR_KEY,
        "status",
        "nvl(length(seq1), 0) AS length1",
        "nvl(length(seq2), 0) AS length2",
    )


def exchange_fastq(spark: SparkSession, folder: str) -> DataFrame:
    """Write the read pairs as two FASTQ files per sample, and return their ``pair_status``."""
    fastq.write_fastq(
        StudyTables(spark, folder).pairs(),
        output_path := new_scratch_path(spark, "fastq"),
    )
    return pair_status(spark, output_path)


def exchange_fastq_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``exchange_fastq``, but use part files with a manifest so that no task writes or reads a whole sample."""
    fastq.write_fastq_parts(
        StudyTables(spark, folder).pairs(),
        output_path := new_scratch_path(spark, "fastq"),
    )
    return pair_status(spark, output_path)


def exchange_fasta(spark: SparkSession, folder: str) -> DataFrame:
    """Write the genome as FASTA, and read it back as uppercase tiles with masked and unknown base counts."""
    output_path = new_scratch_path(spark, "fasta")
    fasta.write_fasta(
        StudyTables(spark, folder)["genome_tiles"], f"{output_path}/files"
    )
    return ingest_fasta(spark, f"{output_path}/files", output_path)


def exchange_sam(spark: SparkSession, folder: str) -> DataFrame:
    """Write the alignments as SAM per sample, and read them back."""
    tables = StudyTables(spark, folder)
    output_path = new_scratch_path(spark, "sam")
    sam.write_sam(tables.reads(), contig_lengths(tables["genome_tiles"]), output_path)
    return sam.read_sam(spark, output_path)


def exchange_cohort_vcf(spark: SparkSession, folder: str) -> DataFrame:
    """Write the samples on the keep list as a compressed multi-sample VCF, and read it back."""
    tables = StudyTables(spark, folder)
    output_path = new_scratch_path(spark, "cohort-vcf")
    cohort, samples = run_concurrently(
        spark, tables.cohort, lambda: tables.people(with_phenotypes=False)
    )
    filtered_cohort = select_samples(
        cohort, [sample.sample_id for sample in samples if sample.on_keep]
    )
    vcf.write_cohort_vcf(
        filtered_cohort.with_records(materialize(filtered_cohort.records)), output_path
    )
    return vcf.read_cohort_vcf(spark, output_path).records.selectExpr(
        *SITE_COLUMNS, GENOTYPE_LIST
    )


def records_in_regions(
    spark: SparkSession, folder: str, regions: Sequence[Region] = FOLLOW_UP_REGIONS
) -> DataFrame:
    """Write the cohort as one indexed VCF file, and use the index to fetch the records in ``regions``."""
    vcf_path = f"{new_scratch_path(spark, 'indexed-vcf')}/cohort.vcf.gz"
    indexed_vcf.write_indexed_vcf(StudyTables(spark, folder).cohort(), vcf_path)
    return indexed_vcf.fetch_regions(spark, vcf_path, regions).records.selectExpr(
        *SITE_COLUMNS, GENOTYPE_LIST
    )


def exchange_ped(spark: SparkSession, folder: str) -> DataFrame:
    """Write the samples on the keep list as PED and MAP, and read back the alleles per sample and chromosome."""
    output_path = new_scratch_path(spark, "ped")
    ped.write_ped(StudyTables(spark, folder).genotypes(kept_only=True), output_path)
    return aggregate_by(
        ped.read_ped_alleles(spark, output_path),
        ["sample_id", "chr", "sex"],
        n_variants="sum(n_variants)",
        alleles="array_join(sort_array(collect_list(struct(stem, alleles))).alleles, '')",
    )


def exchange_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the samples on the keep list as PLINK bed/bim/fam, and read back each variant's bytes and dosages."""
    output_path = new_scratch_path(spark, "packed")
    packed.write_packed(
        StudyTables(spark, folder).genotypes(kept_only=True, with_phenotypes=True),
        output_path,
    )
    exprs = (
        "chr",
        "pos",
        "nvl(snpid, '.') AS snpid",
        "alt AS allele1",
        "ref AS allele2",
    )
    return packed.read_packed(spark, output_path).variants.selectExpr(
        *exprs, "lower(hex(packed)) AS packed", "dosages"
    )
