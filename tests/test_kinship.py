"""Kinship tests against a brute-force reference on a synthetic cohort with two ancestries."""

import random
from fractions import Fraction

import numpy as np
import pytest

from exospark.cli import main
from exospark.operators.samples import Person
from exospark.runtime import store
from exospark.sources.delimited import read_sample_lists, read_table
from exospark.sources.stores import load_genotypes, load_table, save_genotypes
from tests.builders import make_genotype_set
from tests.comparison import rows


def compute_reference_kinship(dosages_a: str, dosages_b: str) -> Fraction | None:
    called_pairs = [a + b for a, b in zip(dosages_a, dosages_b) if "." not in a + b]
    n_het = "".join(called_pairs).count("1")
    return (
        Fraction(
            called_pairs.count("11")
            - 2 * (called_pairs.count("02") + called_pairs.count("20")),
            n_het,
        )
        if n_het
        else None
    )


def compute_reference_selection(
    relatives: dict[str, set[str]], order: list[str]
) -> dict[str, tuple[str, bool]]:
    unrelated_ids, selection = set(), {}
    for sample in order:
        family = {sample}
        while (
            expanded := family.union(*(relatives[member] for member in family))
        ) != family:
            family = expanded
        unrelated_ids |= set() if relatives[sample] & unrelated_ids else {sample}
        selection[sample] = min(family), sample in unrelated_ids
    return selection


@pytest.fixture(scope="module")
def dosages() -> dict[str, str]:
    """Simulate founders of two ancestries, two siblings, a grandchild, and duplicate, inbred and uncalled samples."""
    rng, samples = np.random.default_rng(27), {}
    for ancestry in "AB":
        frequencies = rng.uniform(0.05, 0.95, 900)
        samples |= {f"{ancestry}{i}": rng.binomial(2, frequencies) for i in range(9)}
    for child, parents in {
        "c1": ("A3", "A4"),
        "c2": ("A3", "A4"),
        "grand": ("c1", "A5"),
    }.items():
        samples[child] = sum(rng.binomial(1, samples[parent] / 2) for parent in parents)
    samples |= {
        "B1_again": samples["B1"],
        "inbred": samples["A0"] // 2 * 2,
        "uncalled": np.full(900, 3),
    }
    return {
        name: "".join("012."[3 if rng.random() < 0.02 else code] for code in codes)
        for name, codes in samples.items()
    }


@pytest.mark.parametrize("tile", [5, 1024])
def test_unrelated_job_matches_reference_implementation(spark, dosages, tmp_path, tile):
    variants = [
        *map("".join, zip(*dosages.values())),
        {"contig": "chrX", "dosages": "1" * len(dosages)},
    ]
    save_genotypes(
        make_genotype_set(spark, variants, list(map(Person, dosages))),
        f"{tmp_path}/set",
    )
    main(
        [
            "unrelated",
            f"--genotypes={tmp_path}/set",
            f"--output={tmp_path}",
            f"--set=kinship.tile={tile}",
        ],
        spark,
    )

    kinship = {
        sample: {
            other: compute_reference_kinship(dosages[sample], dosages[other])
            for other in dosages
            if other != sample
        }
        for sample in dosages
    }
    relatives = {
        sample: {other for other, value in row.items() if (value or 0) > 0.0884}
        for sample, row in kinship.items()
    }
    order = sorted(
        dosages,
        key=lambda sample: (len(relatives[sample]), dosages[sample].count("."), sample),
    )
    selection = compute_reference_selection(relatives, order)
    expected = []
    for sample in sorted(dosages):
        candidates = [
            (-value, other)
            for other, value in kinship[sample].items()
            if value is not None
        ]
        neg_kinship, closest = min(candidates, default=(0, None))
        expected.append(
            (
                sample,
                len(relatives[sample]),
                closest,
                closest and float(-neg_kinship),
                *selection[sample],
            )
        )
    assert rows(load_table(spark, f"{tmp_path}/people")) == expected
    assert (
        relatives["B1"] == {"B1_again"}
        and {"A3", "A4", "c2", "grand"} == relatives["c1"]
        and not relatives["B2"]
    )

    unrelated_ids = [sample for sample in dosages if selection[sample][1]]
    assert load_genotypes(spark, f"{tmp_path}/genotypes").sample_ids == unrelated_ids
    assert rows(
        read_sample_lists(spark, remove=f"{tmp_path}/removed"), "fid", "iid"
    ) == [(sample, sample) for sample in sorted(dosages.keys() - unrelated_ids)]
    assert rows(
        read_table(
            spark,
            f"{tmp_path}/related_pairs",
            "sample_id string, other_id string",
            "\t",
        )
    ) == sorted(
        (sample, other)
        for sample in dosages
        for other in relatives[sample]
        if sample < other
    )
