"""Load catalogues of known variants into a store and look up a cohort's calls in it."""

from pyspark.sql import DataFrame, SparkSession

from exospark.operators.catalogues import count_carriers
from exospark.plans.outputs import RunFolder
from exospark.sources.catalogue_store import CATALOGUES, CatalogueStore
from exospark.sources.vcf import read_catalogue, read_sample_vcfs


def load_catalogue(spark: SparkSession, name: str, release: str, store: str) -> None:
    """Load a population or clinical catalogue release into a store, replacing the previous release.

    ``release`` is a sites-only VCF file or a directory of them. BGZF files are read in parallel and need no
    index. The other catalogue is unchanged. The annotation job accepts ``<store>/<name>`` in place of the files.
    """
    CatalogueStore(spark, store).replace(name, read_catalogue(spark, release))


def look_up_calls(spark: SparkSession, vcfs: str, store: str, output: str) -> DataFrame:
    """Count the carriers of each allele in a catalogue store, using single-sample VCF files.

    The store is only scanned. Writes and returns the ``alleles`` table, with ids, significance and n_carriers.
    """

    def build_carrier_counts() -> DataFrame:
        catalogue_store, (calls, _) = CatalogueStore(spark, store), read_sample_vcfs(
            spark, vcfs
        )
        return count_carriers(
            *map(catalogue_store.sites, CATALOGUES), calls, catalogue_store.buckets().n
        )

    with RunFolder(spark, output, [vcfs, store]) as run:
        return run.table("alleles", build_carrier_counts)
