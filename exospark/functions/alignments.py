"""SQL expressions for the SAM flag and CIGAR columns of an alignment."""

# SAM flag bits.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_MATE = 64
SECOND_MATE = 128
SECONDARY = 256
SUPPLEMENTARY = 2048

IS_MAPPED = f"((flag & {UNMAPPED}) = 0 AND contig IS NOT NULL AND pos IS NOT NULL AND cigar IS NOT NULL)"
IS_REVERSE = f"((flag & {REVERSE}) != 0)"
IS_PRIMARY = f"((flag & {SECONDARY | SUPPLEMENTARY}) = 0)"

_CIGAR_OP_SCHEMA = "struct<op: string, op_length: int, read_start: int, genome_start: bigint, after_aligned: boolean>"
_IS_SINGLE_MATCH = "ltrim('0123456789', cigar) = 'M'"
_SINGLE_MATCH_LENGTH = "int(rtrim('M', cigar))"


def is_aligned(op: str) -> str:
    """Return a predicate for CIGAR operations that align read bases to reference bases."""
    return f"{op} IN ('M', '=', 'X')"


def consumes_reference(op: str) -> str:
    """Return a predicate for CIGAR operations that consume reference bases."""
    return f"{op} IN ('M', '=', 'X', 'D', 'N')"


def consumes_query(op: str) -> str:
    """Return a predicate for CIGAR operations that consume query (read) bases."""
    return f"{op} IN ('M', '=', 'X', 'I', 'S')"


# The 0-based, exclusive reference end of a mapped read. Most CIGARs are a single M operation and need no parsing.
REFERENCE_END = f"""(pos - 1 + IF({_IS_SINGLE_MATCH}, {_SINGLE_MATCH_LENGTH}, aggregate(
    regexp_extract_all(cigar, '([0-9]+)[M=XDN]', 1), 0L, (span, digits) -> span + bigint(digits))))"""

# The parsed CIGAR operations of a mapped read, each with its read and reference start offsets and whether it
# directly follows aligned bases.
CIGAR_OPERATIONS = f"""IF(
    {_IS_SINGLE_MATCH},
    array(CAST(struct('M', {_SINGLE_MATCH_LENGTH}, 0, pos - 1, false) AS {_CIGAR_OP_SCHEMA})),
    aggregate(
        transform(
            regexp_extract_all(cigar, '[0-9]+[^0-9]', 0),
            item -> named_struct('op', right(item, 1), 'size', int(left(item, length(item) - 1)))),
        named_struct('read', 0, 'genome', pos - 1, 'aligned', false, 'done', CAST(array() AS array<{_CIGAR_OP_SCHEMA}>)),
        (at, item) -> named_struct(
            'read', at.read + IF({consumes_query("item.op")}, item.size, 0),
            'genome', at.genome + IF({consumes_reference("item.op")}, item.size, 0),
            'aligned', {is_aligned("item.op")},
            'done', at.done || array(
                CAST(struct(item.op, item.size, at.read, at.genome, at.aligned) AS {_CIGAR_OP_SCHEMA}))),
        at -> at.done))"""


def sequencing_cycle(
    offset: str, read_length: str = "read_length", is_reverse: str = "reverse"
) -> str:
    """Return the 1-based sequencing cycle for a 0-based offset in ``seq``, which is in reference orientation."""
    return f"IF({is_reverse}, {read_length} - ({offset}), {offset} + 1)"
