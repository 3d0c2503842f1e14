"""Tests that pileups are shuffled as packed windows and aggregated exactly across batch boundaries."""

import random
from collections import Counter

from exospark.operators.evidence import pileup
from tests.builders import (
    make_alignments,
    random_dna,
    genome,
    mutate,
    encode_qualities,
    read,
)
from tests.comparison import rows, get_shuffled_columns


def test_pileup_does_not_shuffle_per_position_rows(spark, scattered):
    rng = random.Random(3)
    bases = random_dna(rng, 3000)
    reads = []
    expected = Counter()
    for i in range(400):
        start = rng.randrange(2950) if i % 2 else rng.randrange(960, 1000)
        sample = "ab"[i % 3 % 2]
        quality = 10 + i % 30
        seq = mutate(bases[start : start + 50], rng.randrange(50))
        is_reverse = rng.random() < 0.5
        reads.append(
            read(
                f"r{i}",
                start + 1,
                seq,
                sample_id=sample,
                flag=16 * is_reverse,
                qual=encode_qualities(*[quality] * 50),
            )
        )
        for pos, base in enumerate(seq, start + 1):
            site = (sample, pos, base, bases[pos - 1])
            expected.update({(site, is_reverse): 1, (site, "quality"): quality})

    pileup_df = pileup(make_alignments(spark, reads), genome(spark, chr1=bases))
    assert rows(
        pileup_df,
        "sample_id",
        "pos",
        "base",
        "ref",
        "n_forward",
        "n_reverse",
        "sum_quality",
    ) == sorted(
        {
            (
                *site,
                expected[site, False],
                expected[site, True],
                expected[site, "quality"],
            )
            for site, _ in expected
        }
    )
    assert not get_shuffled_columns(pileup_df) & {"pos", "base"}
