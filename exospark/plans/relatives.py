"""Remove related and duplicate samples from a cohort, since the association test assumes independent samples."""

from pyspark.sql import DataFrame, SparkSession

from exospark.operators.genotypes import keep_samples
from exospark.operators.kinship import KinshipSettings, choose_unrelated, close_pairs
from exospark.operators.samples import sample_ids
from exospark.plans.outputs import RunFolder
from exospark.plans.study import GENOTYPES
from exospark.sources.delimited import write_removal_list, write_table
from exospark.sources.stores import load_genotypes, save_genotypes


def select_unrelated(
    spark: SparkSession,
    genotypes: str,
    output: str,
    settings: KinshipSettings = KinshipSettings(),
) -> DataFrame:
    """Identify families in a quality-controlled, unpruned genotype set and select mutually unrelated samples.

    Writes ``related_pairs`` with their kinship, the ``removed`` list and the ``genotypes`` of the retained samples.
    Also writes and returns the ``people`` table.
    """
    with RunFolder(spark, output, [genotypes], settings) as run:
        all_genotypes = load_genotypes(spark, genotypes)
        pairs = run.table("close_pairs", lambda: close_pairs(all_genotypes, settings))
        related = pairs.where("related AND sample_id < other_id").drop("related")
        run.export(
            "related_pairs",
            lambda path: write_table(
                related, path, "\t", order=["sample_id", "other_id"]
            ),
        )
        people = run.table("people", lambda: choose_unrelated(all_genotypes, pairs))
        run.export(
            "removed", lambda path: write_removal_list(people.where("NOT kept"), path)
        )
        unrelated_genotypes = keep_samples(
            all_genotypes, sample_ids(people.where("kept"))
        )
        run.export(GENOTYPES, lambda path: save_genotypes(unrelated_genotypes, path))
    return people
