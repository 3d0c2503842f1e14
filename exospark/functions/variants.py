"""SQL expressions for VCF fields: INFO, alleles, genotypes and ANN entries."""

from exospark.functions.expressions import concat_distinct, string_literals
from exospark.functions.sequences import is_base

# The fields of an ANN entry, in the order of the VCF annotation standard.
ANN_FIELDS = (
    "allele",
    "effect",
    "impact",
    "gene",
    "gene_id",
    "feature",
    "feature_id",
    "biotype",
    "exon_rank",
    "hgvs_c",
    "hgvs_p",
    "cdna_pos_len",
    "cds_pos_len",
    "aa_pos_len",
    "distance",
    "errors",
)

# Impact classes, from most to least severe.
IMPACTS = ("HIGH", "MODERATE", "LOW", "MODIFIER")

# Percent-encodings of the characters reserved in INFO and ANN. '%' must come first to avoid double encoding.
_PERCENT_ENCODINGS = {"%": "%25", ";": "%3B", "=": "%3D", ",": "%2C", "|": "%7C"}

IS_SNP = f"({is_base('ref')} AND ({is_base('alt')} OR alt RLIKE '^[ACGT](,[ACGT])+$'))"

VARIANT_TYPE = f"""CASE WHEN {IS_SNP} THEN 'SNP'
    WHEN {is_base("ref")} AND alt RLIKE '(^|,)[ACGT](,|$)' THEN 'MIXED' ELSE 'OTHER' END"""

# Classifies a record by whether none (SNP), all (INDEL) or some (MIXED) of its ALT alleles differ in length from REF.
TYPE_BY_LENGTH = """CASE WHEN forall(split(alt, ','), allele -> length(allele) = length(ref)) THEN 'SNP'
    WHEN forall(split(alt, ','), allele -> length(allele) != length(ref)) THEN 'INDEL' ELSE 'MIXED' END"""


def info_value(key: str, info: str = "info") -> str:
    """Extract the value of an INFO key (exact, case-sensitive match), or null if it is missing or empty."""
    return f"nullif(substring_index(substring_index(';' || {info}, ';{key}=', -1), ';', 1), '')"


def with_info_value(key: str, value: str, info: str = "info") -> str:
    """Set ``key`` to ``value`` as the last INFO item, preserving the order of the other items."""
    other_items = (
        f"filter(split({info}, ';'), item -> substring_index(item, '=', 1) != '{key}')"
    )
    return f"concat_ws(';', {other_items}, '{key}=' || {value})"


def allele_number(position: int, gt: str = "gt") -> str:
    """Extract the allele number at ``position`` (1 or 2) of a genotype as written, or null for ``.``."""
    return f"try_cast(split_part(replace({gt}, '|', '/'), '/', {position}) AS int)"


def ann_entries(ann: str = info_value("ANN")) -> str:
    """Split an ANN value (by default from ``info``) into entries; null if it is missing, empty or ``.``."""
    return f"split(nullif({ann}, '.'), ',')"


def ann_fields(entry: str) -> str:
    """Split an ANN entry into an array of fields."""
    return f"split({entry}, r'\\|')"


def ann_field(fields: str, name: str) -> str:
    """Extract the named field from a split ANN entry, or null if the entry has too few fields."""
    return f"get({fields}, {ANN_FIELDS.index(name)})"


def ann_values(name: str) -> str:
    """Extract the named field from every ANN entry in ``info``."""
    return (
        f"transform({ann_entries()}, entry -> {ann_field(ann_fields('entry'), name)})"
    )


def impact_rank(impact: str) -> str:
    """Rank an impact class from 1 (most severe) to 4 (least severe); null for unrecognised values."""
    return (
        f"int(nullif(array_position(array({string_literals(IMPACTS)}), {impact}), 0))"
    )


def impact_name(rank: str) -> str:
    """Look up the impact class for a rank; null if the rank is null."""
    return f"elt({rank}, {string_literals(IMPACTS)})"


def encode_field(value: str) -> str:
    """Percent-encode free text for use in an INFO or ANN field."""
    for character, code in _PERCENT_ENCODINGS.items():
        value = f"replace({value}, '{character}', '{code}')"
    return value


def decode_field(value: str) -> str:
    """Decode a value that was percent-encoded by ``encode_field``."""
    for character, code in reversed(_PERCENT_ENCODINGS.items()):
        value = f"replace({value}, '{code}', '{character}')"
    return value


def ann_genes(decoded: bool = False) -> str:
    """Concatenate the sorted, distinct gene symbols of the ANN entries in ``info``, optionally percent-decoded."""
    genes = f"array_remove({ann_values('gene')}, '')"
    return concat_distinct(
        f"transform({genes}, gene -> {decode_field('gene')})" if decoded else genes, ","
    )


# The most severe impact among the ANN entries in ``info``.
ANN_TOP_IMPACT = impact_name(
    f"array_min(transform({ann_values('impact')}, name -> {impact_rank('name')}))"
)
