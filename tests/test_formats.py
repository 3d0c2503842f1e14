"""Test readers against hand-written files and writers against expected bytes, so a shared bug can't go unnoticed.

All file contents in this module, including the malformed ones, are synthetic test data.
"""

import gzip
import random
from pathlib import Path

import pytest

from exospark import schemas
from exospark.operators.genome import contig_lengths
from exospark.operators.genotypes import VARIANT_COLUMNS
from exospark.operators.samples import Person
from exospark.plans.study import PeopleFiles, load_sample_sheet
from exospark.runtime import create_local_table
from exospark.sources import (
    delimited,
    fasta,
    fastq,
    files,
    packed,
    ped,
    sam,
    stores,
    vcf,
)
from exospark.sources.text import write_lines, write_sample_lines
from tests.builders import (
    make_alignments,
    make_call,
    make_calls,
    cohort,
    random_dna,
    genome,
    make_genotype_set,
    make_linked_dosages,
    pairs,
    read,
)
from tests.comparison import rows

VCF_HEADER_PREFIX = (
    "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t"
)


@pytest.fixture
def home(tmp_path) -> Path:
    """Return a temporary directory whose name requires URI escaping."""
    (tmp_path / "my files").mkdir()
    return tmp_path / "my files"


def write_file(path: Path, content: str, compress: bool = False) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(content.encode()) if compress else content.encode())
    return str(path)


def read_shard_lines(folder: Path, suffix: str) -> list[list[str]]:
    def read_content(file: Path) -> bytes:
        return (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )

    return [
        read_content(file).decode().splitlines()
        for file in sorted(folder.glob(f"part-*{suffix}"))
    ]


def test_manifest_strips_only_final_mate_suffix(spark, home):
    for name in (
        "P_1_1.fq.gz",
        "P_1_2.fq.gz",
        "_Q_2.fq.gz",
        "notes.txt",
        "R_1.FQ.GZ",
        "old/OLD_1.fq.gz",
    ):
        write_file(home / name, "")
    assert rows(fastq.build_sample_manifest(spark, home)) == [
        ("P_1", "P_1_1.fq.gz", "P_1_2.fq.gz", True),
        ("_Q", None, "_Q_2.fq.gz", False),
    ]


def test_fastq_lines_are_parsed_by_position(spark, home):
    write_file(home / "S_1.fq.gz", "@r1/1 a comment\nAC\n+r1\n@I\n@r2\n\n+\n\n", True)
    write_file(home / "S_2.fq.gz", "@r1/2\r\nGT\r\n+\r\n+ \r\n@r2\r\nA\r\n+\r\nI", True)
    write_file(home / "T_1.fq.gz", "@r/1\nA\n+\nI\n", True)
    assert rows(fastq.read_fastq(spark, home)) == [
        ("S", "r1", "AC", "@I", "GT", "+ "),
        ("S", "r2", "", "", "A", "I"),
        ("T", "r", "A", "I", None, None),
    ]


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        ("@other\nA\n+\nI\n", "differ"),
        ("", "differ"),
        ("@r\nA\n+\n", "middle of a record"),
        ("r\nA\n+\nI\n", "not FASTQ"),
    ],
)
def test_rejects_mismatched_or_malformed_mate_files(spark, home, second, complaint):
    write_file(home / "S_1.fq.gz", "@r\nA\n+\nI\n", True)
    write_file(home / "S_2.fq.gz", second, True)
    with pytest.raises(Exception, match=complaint):
        fastq.read_fastq(spark, home).collect()


def test_multi_partition_sample_is_written_as_one_sorted_file_per_mate(
    spark, home, scattered
):
    rng = random.Random(14)
    mates = {
        f"r{i:03d}": (random_dna(rng, 9), random_dna(rng, 9))
        for i in rng.sample(range(200), 200)
    }
    for _ in range(2):
        fastq.write_fastq(pairs(spark, **mates), home, ["S1", "empty"])
    for mate in (1, 2):
        expected = "".join(
            f"@{name}/{mate}\n{mates[name][mate - 1]}\n+\nFFFFFFFFF\n"
            for name in sorted(mates)
        )
        assert (
            gzip.decompress((home / f"S1_{mate}.fq.gz").read_bytes()).decode()
            == expected
        )
        assert gzip.decompress((home / f"empty_{mate}.fq.gz").read_bytes()) == b""
    assert len(files.read_part_ranges(f"file:{home}")["S1_1.fq.gz"]) > 1
    assert rows(fastq.read_fastq(spark, home)) == rows(pairs(spark, **mates))

    for mate in (1, 2):
        write_file(home / f"S1_{mate}.fq.gz", "@replaced\nA\n+\nF\n", True)
    assert rows(fastq.read_fastq(spark, home), "read_name") == [("replaced",)]
    with pytest.raises(FileExistsError, match="empty_1.fq.gz"):
        fastq.write_fastq(pairs(spark, **mates), home)


@pytest.mark.parametrize("width", [7, 60])
def test_reads_fasta_records_spanning_file_splits(
    spark, home, configure, scattered, width
):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    rng = random.Random(15)
    contigs = {
        "chr1": random_dna(rng, 950).lower(),
        "chr2": "N",
        "chr3": random_dna(rng, 500),
    }
    wrapped = {
        name: "\n".join(
            bases[start : start + width] for start in range(0, len(bases), width)
        )
        for name, bases in contigs.items()
    }
    path = write_file(
        home / "genome.fa",
        ">empty\n"
        + "".join(
            f">{name}\tsome text\n{lines}\n\n" for name, lines in wrapped.items()
        ),
    )
    assert rows(fasta.read_fasta(spark, path, 100)) == rows(
        genome(spark, 100, **contigs)
    )


def test_fasta_lines_are_wrapped_and_contaminants_keep_full_headers(spark, home):
    fasta.write_fasta(
        genome(spark, 3, b="ACGTA", a="acgt"), home, line_width=4, n_files=1
    )
    assert (home / "genome.0.fa").read_text() == ">a dna\nacgt\n>b dna\nACGT\nA\n"
    path = write_file(home / "kits.fa.gz", ">kit 1\nAC\nGT\n>kit 1\nTT\n", True)
    assert rows(fasta.read_contaminants(spark, [path])) == [
        ("kit 1", "ACGT"),
        ("kit 1", "TT"),
    ]


def test_sam_sample_ids_come_from_read_groups_or_file_name(spark, home):
    write_file(
        home / "lanes.sam.gz",
        (
            "@HD\tVN:1.6\n@RG\tID:lane1\tSM:S1\n"
            "r1\t163\tchr1\t1\t60\t2M\t=\t7\t10\tac\tII\tNM:i:0\tRG:Z:lane1\tXS:i:1\n"
            "r1\t419\tchr2\t5\t0\t2M\t*\t0\t0\t*\t*\n"
            "r2\t77\t*\t0\t0\t*\t*\t0\t0\tAC\t*\n"
        ),
        True,
    )
    write_file(home / "S2.sam", "r3\t0\tchr1\t3\t9\t1M\t*\t0\t0\tA\t*\n")
    assert rows(sam.read_sam(spark, home)) == [
        ("S1", "r1", 2, None, 419, "chr2", 5, 0, "2M", None, None, 0, "", ""),
        ("S1", "r1", 2, "lane1", 163, "chr1", 1, 60, "2M", "chr1", 7, 10, "AC", "II"),
        ("S1", "r2", 1, None, 77, None, None, 0, None, None, None, 0, "AC", "!!"),
        ("S2", "r3", 1, None, 0, "chr1", 3, 9, "1M", None, None, 0, "A", "*"),
    ]


def test_sam_shards_have_headers_and_are_globally_sorted(spark, home):
    reads = [
        read(f"r{pos}", pos, "A", mate_contig="chr1", mate_pos=1)
        for pos in range(99, 0, -1)
    ]
    sam.write_sam(
        make_alignments(spark, reads),
        contig_lengths(genome(spark, chr10="A", chr2="AA")),
        home,
    )
    shards = read_shard_lines(home / "sample_id=S1", ".sam")
    header = [
        "@HD\tVN:1.6\tSO:coordinate",
        "@SQ\tSN:chr2\tLN:2",
        "@SQ\tSN:chr10\tLN:1",
        "@RG\tID:S1\tSM:S1",
    ]
    assert len(shards) > 1 and all(lines[:4] == header for lines in shards)
    assert [line for lines in shards for line in lines[4:]] == [
        f"r{pos}\t0\tchr1\t{pos}\t60\t1M\t=\t1\t0\tA\t?\tRG:Z:S1"
        for pos in range(1, 100)
    ]


def test_vcf_reader_detects_compression_from_content_and_sample_from_header(
    spark, home
):
    record = "\nchr1\t5\t.\tA\tG\t.\tPASS\tQD=2\tGT:DP:AD:GQ\t0|1:7:3,4\n"
    for sample, name, compress in [
        ("A", "1.vcf", False),
        ("B", "2.vcf.gz", True),
        ("C", "3.vcf", True),
        ("D", "4.vcf.gz", False),
    ]:
        write_file(home / name, VCF_HEADER_PREFIX + sample + record, compress)
    write_file(home / "5.vcf", VCF_HEADER_PREFIX + "silent\n")
    write_file(home / "2.vcf.gz.tbi", "an index")
    write_file(home / "notes.txt", "not a VCF")
    records, samples = vcf.read_sample_vcfs(spark, home)
    assert samples == ["A", "B", "C", "D", "silent"]
    assert rows(records) == [
        (name, "chr1", 5, None, "A", "G", None, "PASS", "QD=2", "0|1", [3, 4], 7, None)
        for name in "ABCD"
    ]


def test_writes_vcf_for_sample_without_calls(spark, home):
    vcf.write_sample_vcfs(
        make_calls(spark, [make_call("S1", 5, ad=[3, 4], dp=7)]), home, ["S1", "S2"]
    )
    assert (
        read_shard_lines(home / "sample_id=S1", ".vcf.gz")[-1][-1]
        == "chr1\t5\t.\tA\tG\t50.0\t.\t.\tGT:AD:DP:GQ\t0/1:3,4:7:."
    )
    assert read_shard_lines(home / "sample_id=S2", ".vcf.gz")[0][-1].endswith(
        "FORMAT\tS2"
    )


def test_cohort_vcfs_may_differ_in_sample_order(spark, home):
    write_file(
        home / "1.vcf",
        VCF_HEADER_PREFIX + "A\tB\nchr1\t1\t.\tA\tG\t.\t.\t.\tGT\t0/0\t1|1\n",
    )
    write_file(
        home / "2.vcf",
        VCF_HEADER_PREFIX + "B\tA\nchr1\t2\t.\tA\tG\t.\t.\t.\tGT\t./1\t0/1\n",
    )
    combined = vcf.read_cohort_vcf(spark, home)
    assert (combined.samples, rows(combined.records, "pos", "genotypes")) == (
        ("A", "B"),
        [(1, "0/0\t1|1"), (2, "0/1\t./1")],
    )
    write_file(home / "3.vcf", VCF_HEADER_PREFIX + "A\tC\n")
    with pytest.raises(ValueError, match="3.vcf"):
        vcf.read_cohort_vcf(spark, home)


def test_vcf_round_trip_preserves_custom_headers_and_sample_fields(spark, home):
    custom_headers = [
        '##INFO=<ID=DB,Number=0,Type=Flag,Description="It\'s listed">',
        "##contig=<ID=chr1>",
    ]
    record = "chr1\t1\t.\tA\tG\t7.5\t.\tDB\tGT:AD\t0/1:3,4"
    source = write_file(
        home / "in.vcf",
        VCF_HEADER_PREFIX.replace("#CHROM", "\n".join([*custom_headers, "#CHROM"]))
        + f"A\n{record}\n",
    )
    stores.save_cohort(stores.load_cohort(spark, source), home / "store")
    vcf.write_cohort_vcf(stores.load_cohort(spark, home / "store"), home / "out")
    (lines,) = read_shard_lines(home / "out", ".vcf.gz")
    assert lines[-4:] == [
        *custom_headers,
        VCF_HEADER_PREFIX.splitlines()[1] + "A",
        record,
    ]


@pytest.mark.parametrize("n_positions", [0, 20])
def test_cohort_shards_are_complete_files_in_locus_order(
    spark, home, scattered, n_positions
):
    loci = [
        (contig, pos)
        for contig in ("chr2", "chr10", "chrX", "chrMT")
        for pos in range(1, n_positions)
    ]
    vcf.write_cohort_vcf(
        cohort(
            spark,
            "A",
            *(
                {"contig": contig, "pos": pos, "genotypes": "0/1"}
                for contig, pos in loci[::-1]
            ),
        ),
        home,
    )
    shards = read_shard_lines(home, ".vcf.gz")
    assert shards and all(lines[0].startswith("##fileformat") for lines in shards)
    fields = [
        line.split("\t")
        for lines in shards
        for line in lines
        if not line.startswith("#")
    ]
    assert [(contig, int(pos)) for contig, pos, *_ in fields] == loci
    assert vcf.read_cohort_vcf(spark, home).samples == ("A",)


@pytest.fixture
def five_people(spark):
    people = [Person("A", sex=1, severity=3), *map(Person, "BCDE")]
    return make_genotype_set(
        spark,
        [{"contig": "chrX", "dosages": "00001"}, {"dosages": "012.0", "snpid": "kv1"}],
        people,
    )


def test_ped_and_map_format_and_round_trip(spark, home, five_people):
    ped.write_ped(five_people, home)
    assert (home / "genotypes.00000.map").read_text() == "1\tkv1\t0\t2\n23\t.\t0\t1\n"
    assert (home / "genotypes.00000.ped").read_text().splitlines() == [
        "A A 0 0 1 3 A A A A",
        "B B 0 0 0 -9 A G A A",
        "C C 0 0 0 -9 G G A A",
        "D D 0 0 0 -9 0 0 A A",
        "E E 0 0 0 -9 A A A G",
    ]
    reloaded = ped.read_ped(spark, home)
    assert (reloaded.people, rows(reloaded.variants)) == (
        five_people.people,
        rows(five_people.variants),
    )
    write_file(home / "genotypes.00000.map", "1 kv1 0 2\n")
    with pytest.raises(Exception, match="does not fit the variants"):
        ped.read_ped_alleles(spark, home).collect()


def test_bed_encoding_and_validation(spark, home, five_people):
    packed.write_packed(five_people, home)
    bed_path = home / "genotypes.00000.bed"
    assert bed_path.read_bytes().hex(" ") == "6c 1b 01 4b 03 ff 02"
    assert (
        home / "genotypes.00000.bim"
    ).read_text() == "1\tkv1\t0\t2\tG\tA\n23\t.\t0\t1\tG\tA\n"
    assert (
        (home / "genotypes.00000.fam")
        .read_text()
        .startswith("A A 0 0 1 3\nB B 0 0 0 -9\n")
    )
    for content, expected_error in {
        "6c1b004b03ff02": "doesn't start like",
        "6c1b014b03ff": "size of",
    }.items():
        bed_path.write_bytes(bytes.fromhex(content))
        with pytest.raises(Exception, match=expected_error):
            packed.read_packed(spark, home).variants.collect()


def test_multiple_file_sets_load_as_one_genotype_set(spark, home, scattered):
    genotypes = make_genotype_set(
        spark,
        [
            dosages + "0" * 12 + "1"
            for dosages in make_linked_dosages(random.Random(16), 50, 10, 0.3)
        ],
    )
    for write, load, extension in [
        (packed.write_packed, packed.read_packed, "bed"),
        (ped.write_ped, ped.read_ped, "ped"),
    ]:
        write(genotypes, home / extension, variants_per_set=16)
        assert len(list((home / extension).glob(f"*.{extension}"))) == 4
        assert rows(load(spark, home / extension).variants, *VARIANT_COLUMNS) == rows(
            genotypes.variants
        )


def test_sample_sheet_accepts_mixed_delimiters_and_any_phenotype_column_order(
    spark, home
):
    phenotypes = write_file(
        home / "pheno.txt",
        "FID IID age stage SEX\nA A 30 1 1\n  A   A  NA 3 2\n\nB\tB\t\t2\t1\nC \tC\t1\t1\t1\n",
    )
    people_files = PeopleFiles(
        phenotypes, keep=phenotypes, sex=write_file(home / "sex.txt", "A A 1\nB B\n")
    )
    assert rows(
        load_sample_sheet(
            create_local_table(spark, "ABC", "sample_id string"), people_files, "stage"
        )
    ) == [
        ("A", True, False, True, 1, 3, 2, None),
        ("B", True, False, True, 0, 2, 1, None),
        ("C", False, False, False, 0, None, None, None),
    ]


def test_tables_are_quoted_on_request_and_read_by_column_name(spark, home):
    df = create_local_table(
        spark,
        [(2, 'say "a,b"', None), (1, " x", 1e-300)],
        "pos bigint, note string, pval double",
    )
    delimited.write_table(df, home, quote=True, order=["pos"])
    assert read_shard_lines(home, ".csv") == [
        ['"pos","note","pval"', '"1"," x","1.0E-300"', '"2","say ""a,b""","NA"']
    ]
    assert rows(delimited.read_table(spark, home, "note string, pval double")) == rows(
        df, "note", "pval"
    )
    with pytest.raises(ValueError, match="hwepval"):
        delimited.read_table(spark, home, schemas.ASSOC_RESULTS)


@pytest.mark.parametrize("suffix", [".sam", ".vcf.gz", ".txt"])
def test_shards_are_committed_with_final_names_and_verbatim_lines(spark, home, suffix):
    lines = [
        "#hash",
        '"quoted", and \\"escaped\\',
        " padded\t",
        "\0nul\x1f",
        "é語",
        "x" * 100_000,
    ]
    df = create_local_table(
        spark,
        [("S1", *numbered_line) for numbered_line in enumerate(lines)],
        "sample_id string, no int, line string",
    )
    write_lines(df, home / "all", ["no"], '##a="b"\n#c', suffix)
    write_sample_lines(df, home / "each", ["no"], "'##a=\"b\"\n#c'", suffix)
    for folder in (home / "all", home / "each" / "sample_id=S1"):
        shards = read_shard_lines(folder, suffix)
        assert {tuple(shard[:2]) for shard in shards} == {('##a="b"', "#c")}
        assert [line for shard in shards for line in shard[2:]] == lines
        assert all(
            (folder / f".{file.name}.crc").exists() for file in folder.glob("part-*")
        )


def test_bedgraph_intervals_are_written_in_genome_order(spark, home):
    runs = [
        ("S1", contig, start, start + 5, 1)
        for contig in ("chr2", "chr10", "chrM")
        for start in (9, 20, 100)
    ]
    schema = "sample_id string, contig string, run_start bigint, run_end bigint, depth bigint"
    delimited.write_bedgraph(create_local_table(spark, runs[::-1], schema), home)
    assert sum(read_shard_lines(home / "sample_id=S1", ".bdg"), []) == [
        "\t".join(map(str, run[1:])) for run in runs
    ]


def test_region_scan_prunes_contig_partitions_and_save_overwrites(spark, home):
    stores.save_alignments(
        make_alignments(spark, [read("earlier", 12, "A", contig="1")]), home
    )
    reads = [
        read("ends before", 6, "AAAAA", contig="1"),
        read("spliced over", 1, "AA", cigar="1M50N1M", contig="1"),
        read("last base", 20, "AA", contig="1"),
        read("after", 21, "AA", contig="1"),
        read("unmapped", 15, "AA", flag=4, contig="1"),
        read("elsewhere", 15, "AA", contig="2"),
        read("nowhere", None, "AA", contig=None),
    ]
    stores.save_alignments(make_alignments(spark, reads), home)
    assert rows(stores.load_alignments(spark, home)) == rows(
        make_alignments(spark, reads)
    )
    for file in (home / "contig=2").glob("part-*"):
        file.write_text("no longer Parquet")
    assert rows(
        stores.scan_regions(spark, home, [stores.Region("1", 10, 20)]), "read_name"
    ) == [("last base",), ("spliced over",)]


@pytest.mark.parametrize(
    "write",
    [
        stores.save_table,
        delimited.write_table,
        lambda df, path: delimited.write_list(df, path, ["id"], ["id"]),
    ],
    ids=["parquet", "csv", "text"],
)
def test_overwrite_archives_previous_output_and_rejects_unrelated_files(
    spark, home, write
):
    def read_part_files(folder: Path) -> dict[str, bytes]:
        return {file.name: file.read_bytes() for file in folder.glob("part-*")}

    write(spark.range(3), home)
    old_parts = read_part_files(home)
    write(spark.range(5), home)
    new_parts, (archive_dir,) = (
        read_part_files(home),
        (home.parent / files.SUPERSEDED).iterdir(),
    )
    assert (
        old_parts
        and new_parts
        and read_part_files(archive_dir) == old_parts
        and not old_parts.keys() & new_parts.keys()
    )

    write_file(home / "thesis.txt", "the only copy")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write(spark.range(1), home)
    assert (home / "thesis.txt").exists() and read_part_files(home) == new_parts
