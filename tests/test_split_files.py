"""Tests for splittable files: BGZF, tabix indexes, paired and multi-part FASTQ, and random access by offset.

All file contents, including the corrupt ones, are synthetic.
"""

import gzip
import random
import struct
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from exospark.cli import main
from exospark.operators.genotypes import VARIANT_COLUMNS, Cohort, select_chromosome
from exospark.sources import bgzf, fasta, fastq, indexed_vcf, packed, tabix, vcf
from exospark.sources.stores import Region
from tests.builders import (
    block_gzip,
    make_call,
    make_calls,
    cohort,
    random_dna,
    genome,
    make_genotype_set,
    pairs,
)
from tests.comparison import read_gzip_text, rows, get_shuffled_columns
from tests.simulation import VCF_HEADER


def decompress_from_offset(compressed: bytes, virtual_offset: int) -> bytes:
    return gzip.decompress(compressed[virtual_offset >> 16 :])[
        virtual_offset & 0xFFFF :
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\né", max_size=60), min_size=1, max_size=3),
    st.integers(1, 25),
    st.integers(1, 300),
)
def test_each_line_belongs_to_exactly_one_split(
    tmp_path_factory, texts, block_size, split_bytes
):
    path = tmp_path_factory.getbasetemp() / "lines.gz"
    full_text = "".join(texts)
    path.write_bytes(
        data := b"".join(block_gzip(text.encode(), block_size) for text in texts)
    )
    splits = [
        (f"file:{path}", start, start + split_bytes)
        for start in range(0, len(data), split_bytes)
    ]
    lines = [
        line
        for split in splits
        for batch in bgzf.read_split_lines(*split)
        for line in zip(*batch)
    ]
    assert [line.as_py() for _, line in lines] == full_text.splitlines()
    assert [
        decompress_from_offset(data, offset).decode().split("\n")[0]
        for offset, _ in lines
    ] == full_text.splitlines()
    assert sum(bgzf.count_line_ends(*split)[1] for split in splits) == full_text.count(
        "\n"
    )


def test_bgzf_skips_false_block_headers_and_detects_corruption(tmp_path):
    data = block_gzip(b"one\n" + bgzf.EOF_MARKER + b"\ntwo\n" * 9, 60, level=0)
    (path := tmp_path / "stored.gz").write_bytes(data)
    with bgzf.open_file(f"file:{path}") as stream:
        assert (
            bgzf.find_next_block(stream, 1) == int.from_bytes(data[16:18], "little") + 1
        )
    path.write_bytes(data.replace(b"one", b"six"))
    with pytest.raises(ValueError, match="damaged"):
        list(bgzf.read_split_lines(f"file:{path}", 0, len(data)))
    path.write_bytes(data[:-5])
    assert bgzf.get_bgzf_size(f"file:{path}") is None


def test_external_vcf_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 4000})
    text = VCF_HEADER + "".join(
        f"1\t{pos}\tkv{pos}\tA\tG\t.\t.\t.\r\n" for pos in range(1, 2000)
    )
    (input_dir := tmp_path / "my files").mkdir()
    (input_dir / "blocked.vcf.gz").write_bytes(block_gzip(text.encode(), 500))
    (input_dir / "plain.vcf").write_text(
        VCF_HEADER + "2\t2000\tkv2000\tA\tG\t.\t.\t.\n"
    )
    actual = rows(
        vcf.read_catalogue(spark, input_dir),
        "pos",
        "variant_id",
        "spark_partition_id()",
    )
    assert [row[:2] for row in actual] == [(pos, f"kv{pos}") for pos in range(1, 2001)]
    assert len({row[2] for row in actual[:-1]}) == 4


@pytest.fixture
def delivery(tmp_path, configure):
    """Return a function that writes paired BGZF FASTQ files and returns the expected read pairs.

    Mates differ in length, and quality strings start with @, as header lines do.
    """
    configure({"spark.sql.files.maxPartitionBytes": 4000})
    rng = random.Random(22)
    mates = [
        (
            random_dna(rng, rng.randrange(1, 40)),
            random_dna(rng, rng.randrange(1, 20 + i)),
        )
        for i in range(400)
    ]

    def write_mate_files(sample: str, *n_records: int | None) -> list[tuple]:
        for mate, n in enumerate(n_records, 1):
            reads = (pair[mate - 1] for pair in mates[:n])
            text = "".join(
                f"@r{i}/{mate}\n{seq}\n+\n{'@' * len(seq)}\n"
                for i, seq in enumerate(reads)
            )
            if n is not None:
                (tmp_path / f"{sample}_{mate}.fq.gz").write_bytes(
                    block_gzip(text.encode()[:-1], 300 * mate)
                )
        return [
            (
                sample,
                f"r{i}",
                *(
                    n and field
                    for seq, n in zip(pair, n_records)
                    for field in (seq, "@" * len(seq))
                ),
            )
            for i, pair in enumerate(mates[: n_records[1]])
        ]

    return write_mate_files


@pytest.mark.parametrize("n_records", [(399, 400), (400, 100)])
def test_rejects_bgzf_mate_files_with_different_record_counts(
    spark, tmp_path, delivery, n_records
):
    delivery("S", *n_records)
    with pytest.raises(Exception, match="differ"):
        fastq.read_fastq(spark, tmp_path).collect()


def test_fastq_parts_are_committed_by_manifest_and_can_be_concatenated(
    spark, tmp_path, scattered, monkeypatch
):
    rng = random.Random(23)
    parts_dir = tmp_path / "parts"
    expected_dir = tmp_path / "whole"
    pairs_df = pairs(
        spark,
        **{f"r{i:03d}": (random_dna(rng, 9), random_dna(rng, 9)) for i in range(200)},
    )

    def fail_on_last_record(name: str, records: object) -> bytes:
        return 1 / 0 if "r199" in str(records) else b""

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(fastq, "file_bytes", fail_on_last_record)
        fastq.write_fastq_parts(pairs_df, parts_dir)
    assert not [file for file in parts_dir.rglob(".part-*") if file.suffix != ".crc"]
    with pytest.raises(FileNotFoundError, match="never committed"):
        fastq.read_fastq(spark, parts_dir)

    manifest = fastq.write_fastq_parts(pairs_df, parts_dir, ["empty"]).collect()
    assert (
        sum(part.n_pairs for part in manifest)
        == 200
        > 3 * max(part.n_pairs for part in manifest)
    )
    assert {
        parts_dir / name for part in manifest for name in (part.file1, part.file2)
    } == set(parts_dir.glob("sample_id=*/*"))
    assert rows(fastq.read_fastq(spark, parts_dir)) == rows(pairs_df)

    main(["join-fastq", f"--parts={parts_dir}", f"--output={tmp_path}/joined"], spark)
    fastq.write_fastq(pairs_df, expected_dir, ["empty"])
    for name in ("S1_1.fq.gz", "S1_2.fq.gz", "empty_1.fq.gz", "empty_2.fq.gz"):
        assert read_gzip_text([tmp_path / "joined" / name]) == read_gzip_text(
            [expected_dir / name]
        )


def test_single_record_tabix_index_matches_expected_bytes():
    contig_index = tabix.ContigIndex()
    contig_index.add(1, 1, (7 << 16, 9 << 16), 1)
    expected = b"TBI\1" + struct.pack("<8i", 1, 2, 1, 2, 0, 35, 0, 5) + b"chr1\0"
    expected += struct.pack(
        "<iIi2QIi4Q", 2, 4682, 1, 7 << 16, 9 << 16, 37450, 2, 7 << 16, 9 << 16, 1, 0
    )
    expected += struct.pack("<i2Q", 2, 7 << 16, 7 << 16)
    assert gzip.decompress(tabix.to_bytes({"chr1": contig_index})) == expected


def test_fetch_regions_does_not_decompress_entire_file(spark, tmp_path, scattered):
    rng = random.Random(24)
    path = tmp_path / "cohort.vcf.gz"
    sites = [
        {
            "contig": contig,
            "pos": pos,
            "ref": "A" * rng.choice([1, 1, 1, 300, 40_000]),
            "genotypes": "0/1",
        }
        for contig in ("chr2", "chr10", "chrM")
        for pos in sorted(rng.sample(range(1, 400_000), 100))
    ]
    indexed_vcf.write_indexed_vcf(cohort(spark, "S1", *reversed(sites)), path)
    data = path.read_bytes()
    loaded = indexed_vcf.read_bgzf_vcf(spark, path)
    offset_rows = rows(loaded.records, "virtual_offset", "contig", "pos")
    assert loaded.samples == ("S1",) and [row[1:] for row in offset_rows] == [
        (site["contig"], site["pos"]) for site in sites
    ]
    for offset, contig, pos in offset_rows[::9]:
        assert decompress_from_offset(data, offset).startswith(
            f"{contig}\t{pos}\t".encode()
        )
    assert (
        data.index(bgzf.EOF_MARKER) == len(data) - 28
        and gzip.decompress(data).count(b"#CHROM") == 1
    )

    path.write_bytes(data[:-40] + bytes(12) + data[-28:])
    starts = [
        (contig, start)
        for contig in ("chr2", "chr10", "chr5")
        for start in rng.sample(range(450_000), 4)
    ]
    regions = [
        Region(contig, start, start + rng.choice([1, 500, 50_000]))
        for contig, start in starts
    ]
    regions += [
        Region("chr2", sites[7]["pos"] - 1, sites[7]["pos"]),
        Region("chr2", 9, 9),
    ]
    assert rows(
        indexed_vcf.fetch_regions(spark, path, regions).records, "contig", "pos"
    ) == sorted(
        {
            (contig, site["pos"])
            for site in sites
            for contig, start, end in regions
            if contig == site["contig"]
            and start < end
            and start - len(site["ref"]) < site["pos"] - 1 < end
        }
    )
    with pytest.raises((zlib.error, gzip.BadGzipFile, EOFError)):
        gzip.decompress(path.read_bytes())


def test_release_has_complete_header_and_survives_failed_overwrite(spark, tmp_path):
    records = [
        make_call("S1", 2, "T", "0|1", ad=[9, 7], dp=16, gq=99),
        make_call("S2", 2, "G", "1/1"),
        make_call("S3", 2, "T,G", "./1", ad=[1, None, 3], dp=4),
        make_call("S1", 1, contig="chrUn"),
        make_call("S1", 3, "AT"),
    ]
    calls_df = make_calls(spark, records).selectExpr(
        "*", "IF(sample_id = 'S2', 'LowDepth', 'PASS') AS filters"
    )
    vcf.write_sample_vcfs(calls_df, f"{tmp_path}/vcfs", ["S4"])
    genome(spark, chr1="AAAA", chrUn="A").write.parquet(f"{tmp_path}/genome")
    path = tmp_path / "out" / "cohort.vcf.gz"
    main(
        [
            "release",
            f"--vcfs={tmp_path}/vcfs",
            f"--genome={tmp_path}/genome",
            f"--file={path}",
        ],
        spark,
    )

    released = indexed_vcf.fetch_regions(spark, path, [Region("chr1", 0, 4)])
    with pytest.raises(Exception, match="beyond what the index can hold"):
        indexed_vcf.write_indexed_vcf(
            cohort(spark, "S1", {"pos": 1 << 30, "genotypes": "0/1"}), path
        )
    assert sorted(file.name for file in path.parent.iterdir()) == [
        "cohort.vcf.gz",
        "cohort.vcf.gz.tbi",
    ]
    *header, record = gzip.decompress(path.read_bytes()).decode().splitlines()
    assert record.split("\t") == [
        "chr1",
        "2",
        ".",
        "A",
        "G,T",
        "50.0",
        "LowDepth",
        "AC=2,1;AN=6;DP=20",
        "GT:AD:DP:GQ",
        "0/2:9,.,7:16:99",
        "1/1:.:.:.",
        "./.:1,3,.:4:.",
        "0/0",
    ]
    declared = {line[2:].split(",")[0] for line in header}
    assert {
        "INFO=<ID=AC",
        "INFO=<ID=AN",
        "FORMAT=<ID=GQ",
        "FILTER=<ID=LowDepth",
        "contig=<ID=chr1",
    } < declared

    indexed_vcf.write_indexed_vcf(
        Cohort(released.records.limit(0), released.samples), path
    )
    assert (
        indexed_vcf.fetch_regions(spark, path, [Region("chr1", 0, 4)]).records.count()
        == 0
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_indexed_fasta_is_read_by_offset(spark, tmp_path, line_end):
    rng = random.Random(25)
    path = tmp_path / "genome.fa"
    text = ""
    index = ""
    contigs = {
        "chr1": random_dna(rng, 950).lower(),
        "empty": "",
        "chr2": random_dna(rng, 120),
    }
    for name, bases in contigs.items():
        text += f">{name} some text{line_end}"
        index += f"{name}\t{len(bases)}\t{len(text)}\t60\t{60 + len(line_end)}\n"
        text += "".join(
            bases[start : start + 60] + line_end for start in range(0, len(bases), 60)
        )
    path.write_bytes(text.encode())
    Path(f"{path}.fai").write_text(index)
    tiles_df = fasta.read_fasta(spark, path, 100)
    assert rows(tiles_df) == rows(
        genome(spark, 100, **contigs)
    ) and "seq" not in get_shuffled_columns(tiles_df)

    path.write_bytes(text.replace(contigs["chr1"][:60], ">" * 60).encode())
    assert len(tiles_df.where("contig = 'chr2' OR tile_start >= 100").collect()) == 11
    with pytest.raises(Exception, match="not the index"):
        tiles_df.collect()


def test_filter_on_packed_genotypes_skips_unneeded_bytes(spark, tmp_path):
    variants = [
        {"contig": f"chr{i // 4 + 1}", "dosages": f"{i % 3}1.20"} for i in range(12)
    ]
    genotypes = make_genotype_set(spark, variants)
    packed.write_packed(genotypes, tmp_path, variants_per_set=9)
    (tmp_path / "genotypes.00001.bed").write_bytes(b"damaged")
    loaded = packed.read_packed(spark, tmp_path)
    actual_df, expected_df = (
        select_chromosome(genotype_set, 2).variants
        for genotype_set in (loaded, genotypes)
    )
    assert rows(actual_df, *VARIANT_COLUMNS) == rows(expected_df)
    assert len(rows(loaded.variants, "contig", "pos")) == 12
    with pytest.raises(Exception, match="doesn't start like"):
        loaded.variants.collect()
