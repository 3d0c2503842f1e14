"""Constants and SQL expressions for nucleotide codes, strand complements and codon translation."""

from exospark.functions.expressions import string_literals

BASES = "ACGT"

# IUPAC nucleotide codes and the bases each represents.
IUPAC_CODES = {
    "A": "A",
    "C": "C",
    "G": "G",
    "T": "T",
    "R": "AG",
    "Y": "CT",
    "S": "CG",
    "W": "AT",
    "K": "GT",
    "M": "AC",
    "B": "CGT",
    "D": "AGT",
    "H": "ACT",
    "V": "ACG",
    "N": "ACGT",
}

# The standard genetic code, mapping each residue to its codons. '*' denotes stop.
GENETIC_CODE = {
    "Ala": "GCA GCC GCG GCT",
    "Arg": "AGA AGG CGA CGC CGG CGT",
    "Asn": "AAC AAT",
    "Asp": "GAC GAT",
    "Cys": "TGC TGT",
    "Gln": "CAA CAG",
    "Glu": "GAA GAG",
    "Gly": "GGA GGC GGG GGT",
    "His": "CAC CAT",
    "Ile": "ATA ATC ATT",
    "Leu": "CTA CTC CTG CTT TTA TTG",
    "Lys": "AAA AAG",
    "Met": "ATG",
    "Phe": "TTC TTT",
    "Pro": "CCA CCC CCG CCT",
    "Ser": "AGC AGT TCA TCC TCG TCT",
    "Thr": "ACA ACC ACG ACT",
    "Trp": "TGG",
    "Tyr": "TAC TAT",
    "Val": "GTA GTC GTG GTT",
    "*": "TAA TAG TGA",
}
START_CODON = "ATG"

# The one-letter code of each residue.
RESIDUE_LETTERS = {
    "Ala": "A",
    "Arg": "R",
    "Asn": "N",
    "Asp": "D",
    "Cys": "C",
    "Gln": "Q",
    "Glu": "E",
    "Gly": "G",
    "His": "H",
    "Ile": "I",
    "Leu": "L",
    "Lys": "K",
    "Met": "M",
    "Phe": "F",
    "Pro": "P",
    "Ser": "S",
    "Thr": "T",
    "Trp": "W",
    "Tyr": "Y",
    "Val": "V",
    "*": "*",
}

PHRED_OFFSET = 33


def complement(bases: str) -> str:
    """Return the complement of an upper-case IUPAC sequence, without reversing it."""
    return f"translate({bases}, 'ACGTRYKMBVDH', 'TGCAYRMKVBHD')"


def reverse_complement(bases: str) -> str:
    """Return the reverse complement of an upper-case IUPAC sequence."""
    return f"reverse({complement(bases)})"


def is_base(expr: str) -> str:
    """Return a predicate that matches a single A, C, G or T."""
    return f"{expr} IN ({string_literals(BASES)})"


_ALLOWED_BASES = f"map({string_literals(text for entry in IUPAC_CODES.items() for text in entry)})[code]"


def count_iupac_expansions(bases: str) -> str:
    """Count the unambiguous expansions of an upper-case IUPAC sequence; null if it contains an invalid code."""
    product = (
        f"aggregate(split({bases}, ''), 1L, (n, code) -> n * length({_ALLOWED_BASES}))"
    )
    return f"IF({bases} RLIKE '[^{BASES}]', {product}, 1L)"


def expand_iupac(bases: str, index: str) -> str:
    """Return the expansion of an IUPAC sequence at a 0-based ``index`` below ``count_iupac_expansions``."""
    base = (
        f"substring({_ALLOWED_BASES}, int(made.rest % length({_ALLOWED_BASES})) + 1, 1)"
    )
    return f"""IF({bases} NOT RLIKE '[^{BASES}]', {bases}, aggregate(split({bases}, ''), ({index} AS rest, '' AS stem),
        (made, code) -> (made.rest DIV length({_ALLOWED_BASES}) AS rest, made.stem || {base} AS stem)).stem)"""


def translate_codon(codon: str) -> str:
    """Translate a codon to its three-letter amino acid, or ``*`` for stop; null unless it is three unambiguous bases."""
    map_entries = ", ".join(
        f"'{triplet}', '{residue}'"
        for residue, codons in GENETIC_CODE.items()
        for triplet in codons.split()
    )
    return f"try_element_at(map({map_entries}), {codon})"


def decode_phred(character: str) -> str:
    """Decode a Phred+33 character to its quality score."""
    return f"(ascii({character}) - {PHRED_OFFSET})"
