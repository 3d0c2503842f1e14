"""SQL expressions to normalize contig names across sources and map them to numeric codes and sort keys."""

from collections.abc import Sequence

from exospark.functions.expressions import string_literals

AUTOSOMES = tuple(f"chr{number}" for number in range(1, 23))
CANONICAL_CONTIGS = (*AUTOSOMES, "chrX", "chrY", "chrM")

# Numeric codes for the non-autosomal chromosomes in genotype and result files.
CHROMOSOME_CODES = {"X": 23, "Y": 24, "XY": 25, "MT": 26}


def contig_join_key(contig: str = "contig") -> str:
    """Normalize a contig name for use as a join key: strip the ``chr`` prefix and map ``M`` to ``MT``."""
    return f"""CASE WHEN {contig} IN ('M', 'chrM') THEN 'MT'
        WHEN startswith({contig}, 'chr') THEN substring({contig}, 4) ELSE {contig} END"""


def chromosome_code(contig: str = "contig") -> str:
    """Map a contig to its code: 1 to 22 for autosomes, ``CHROMOSOME_CODES`` for other chromosomes, null if unplaced."""
    join_key = contig_join_key(contig)
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {code}" for name, code in CHROMOSOME_CODES.items()
    )
    return f"CASE {join_key} {when_clauses} ELSE try_cast({join_key} AS int) END"


def chromosome_name(code: str = "chr") -> str:
    """Map a chromosome code to its contig name."""
    when_clauses = " ".join(
        f"WHEN {number} THEN '{name}'" for name, number in CHROMOSOME_CODES.items()
    )
    return f"concat('chr', CASE {code} {when_clauses} ELSE string({code}) END)"


def is_chromosome(code: int, contig: str = "contig") -> str:
    """Match any alias of a chromosome, using a literal ``IN`` list to allow predicate pushdown."""
    aliases = [
        str(code),
        *(name for name, number in CHROMOSOME_CODES.items() if number == code),
    ]
    aliases += ["M"] * ("MT" in aliases)
    return f"{contig} IN ({string_literals(prefix + alias for alias in aliases for prefix in ('chr', ''))})"


def is_autosome(contig: str = "contig") -> str:
    """Match chromosomes 1 to 22, with or without ``chr``, using a literal ``IN`` list to allow predicate pushdown."""
    return f"{contig} IN ({string_literals(AUTOSOMES)}, {string_literals(name.removeprefix('chr') for name in AUTOSOMES)})"


def contig_rank(
    contig: str = "contig", ordered: Sequence[str] = (*CANONICAL_CONTIGS, "chrMT")
) -> str:
    """Return the primary sort key for genomic order: the ``ordered`` contigs first, then all others.

    The default includes ``chrMT`` so the mitochondrial contig keeps its sort position after annotation renames it.
    """
    return f"pmod(array_position(array({string_literals(ordered)}), {contig}) - 1, {len(ordered) + 1})"


def locus_sort_keys(position: str = "pos") -> list[str]:
    """Return the sort keys for genomic order."""
    return [contig_rank(), "contig", position]
