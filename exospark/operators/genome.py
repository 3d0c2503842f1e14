"""The reference genome as a table of tiles (contig, tile_start, seq) that other tables can equi-join to."""

from pyspark.sql import DataFrame

from exospark.functions.contigs import contig_rank
from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.runtime import collect_bounded

# The width of the genome windows that reads and exons are joined to.
WINDOW_SIZE = 1000

# A SAM or VCF header lists all contigs, so the list has to fit in memory anyway.
MAX_CONTIGS = 1_000_000


def split_into_tile_parts(chunks: DataFrame, width: int, overlap: int = 0) -> DataFrame:
    """Split each chunk into one ``part`` per ``retile`` tile (``tile_no``) it overlaps, keeping the chunk's tile_start."""
    first_tile = f"floor((tile_start - {overlap}) / {width})"
    last_tile = f"(tile_start + length(bases) - 1) DIV {width}"
    offset = f"greatest(tile_no * {width} - tile_start, 0)"
    max_length = f"tile_no * {width} + {width + overlap} - tile_start - {offset}"
    return (
        chunks.where("seq != ''")
        .selectExpr("contig", "tile_start", "binary(seq) AS bases")
        .selectExpr("*", f"explode(sequence({first_tile}, {last_tile})) AS tile_no")
        .selectExpr(
            "contig",
            "tile_no",
            "tile_start",
            f"string(substring(bases, {offset} + 1, {max_length})) AS part",
        )
    )


def _assemble_tiles(chunks: DataFrame, width: int, overlap: int = 0) -> DataFrame:
    concat_expr = (
        "array_join(sort_array(collect_list(struct(tile_start, part))).part, '')"
    )
    return aggregate_by(
        split_into_tile_parts(chunks, width, overlap),
        ["contig", "tile_no"],
        seq=concat_expr,
    )


def retile(chunks: DataFrame, width: int, overlap: int = 0) -> DataFrame:
    """Regroup contiguous sequence chunks of any size into tiles that start at multiples of ``width``.

    With an ``overlap``, each tile also includes that many bases of the next, and a tile at ``-width`` holds only the
    contig's first bases.
    """
    return _assemble_tiles(chunks, width, overlap).selectExpr(
        "contig", f"tile_no * {width} AS tile_start", "seq"
    )


def genome_windows(genome: DataFrame, hot: bool = True) -> DataFrame:
    """Return the upper-cased genome as rows of ``WINDOW_SIZE`` bases (contig, window_no, window_bases).

    With ``hot``, a downstream join reshuffles the windows, which lets adaptive query execution split skewed
    partitions. If the other side has no hot keys, pass ``hot=False`` to reuse the existing partitioning.
    """
    if hot:
        windows = with_sql_columns(
            retile(genome, WINDOW_SIZE), window_no=f"tile_start DIV {WINDOW_SIZE}"
        )
    else:
        windows = _assemble_tiles(genome, WINDOW_SIZE).withColumnRenamed(
            "tile_no", "window_no"
        )
    return windows.selectExpr("contig", "window_no", "upper(seq) AS window_bases")


def contig_lengths(genome: DataFrame) -> DataFrame:
    """Return the ``length`` of each contig."""
    return aggregate_by(
        genome, ["contig"], length="max(tile_start + octet_length(seq))"
    )


def collect_header_contigs(
    lengths: DataFrame, rank: str = contig_rank()
) -> list[tuple[str, int]]:
    """Collect ``contig_lengths`` to the driver in file header order."""
    ranked = collect_bounded(
        lengths.selectExpr(rank, "contig", "length"), MAX_CONTIGS, "contigs"
    )
    return [(contig, length) for _, contig, length in sorted(ranked)]


def with_tile_stats(genome: DataFrame) -> DataFrame:
    """Upper-case the tiles and add counts of soft-masked (n_masked) and unknown (n_unknown) bases."""
    return with_sql_columns(
        genome,
        seq="upper(seq)",
        n_masked="IF(seq = upper(seq), 0, length(regexp_replace(seq, '[^a-z]+', '')))",
        n_unknown="octet_length(seq) - octet_length(replace(upper(seq), 'N', ''))",
    )
