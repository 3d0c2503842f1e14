"""Per-sample variant calls: latest-record deduplication, variant typing, hard filtering and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exospark.functions.contigs import contig_join_key
from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    finite_or_null,
    aggregate_by,
    string_literals,
)
from exospark.functions.variants import IS_SNP, VARIANT_TYPE, allele_number, info_value

CALL_KEY = ("sample_id", "contig", "pos", "ref")

# Maps each site metric's INFO key to its column name.
METRICS = {
    "QD": "qd",
    "SOR": "sor",
    "FS": "fs",
    "MQ": "mq",
    "MQRankSum": "mq_rank_sum",
    "ReadPosRankSum": "read_pos_rank_sum",
}

# Standard SNP hard filters, mapping each filter name to its failure condition.
SNP_RULES = {
    "QD2": "qd < 2",
    "QUAL30": "qual < 30",
    "SOR3": "sor > 3",
    "FS60": "fs > 60",
    "MQ40": "mq < 40",
    "MQRankSum-12.5": "mq_rank_sum < -12.5",
    "ReadPosRankSum-8": "read_pos_rank_sum < -8",
}

Rules = Mapping[str, str | Column]

# Purine-to-purine and pyrimidine-to-pyrimidine substitutions, as ref followed by alt.
TRANSITIONS = ("AG", "GA", "CT", "TC")


def get_latest_calls(calls: DataFrame) -> DataFrame:
    """Return the latest record for each sample and site. Each task deduplicates locally before the shuffle."""
    recency_rank = f"row_number() OVER (PARTITION BY {', '.join(CALL_KEY)} ORDER BY called_at DESC)"
    return with_sql_columns(calls, age=recency_rank).where("age = 1").drop("age")


def select_variant_type(calls: DataFrame, variant_type: str = "SNP") -> DataFrame:
    """Filter calls by variant type: 'SNP' (all ALTs are SNPs), 'MIXED' (only some are) or 'OTHER'."""
    return calls.where(
        IS_SNP if variant_type == "SNP" else F.expr(VARIANT_TYPE) == variant_type
    )


def with_metrics(calls: DataFrame) -> DataFrame:
    """Add the ``METRICS`` columns from ``info``; missing, non-numeric or non-finite values become null."""
    parsed = with_sql_columns(
        calls,
        **{
            name: f"try_cast({info_value(key)} AS double)"
            for key, name in METRICS.items()
        },
    )
    return with_sql_columns(
        parsed, **{name: finite_or_null(name) for name in METRICS.values()}
    )


def with_alleles(calls: DataFrame) -> DataFrame:
    """Parse the genotype into allele1 and allele2 (in GT order, null for ``.``) and a ``phased`` flag."""
    return with_sql_columns(
        calls,
        allele1=allele_number(1),
        allele2=allele_number(2),
        phased="contains(gt, '|')",
    )


def with_carried_alleles(calls: DataFrame, condition: str = "true") -> DataFrame:
    """Apply ``with_alleles`` and add carried1 and carried2: the distinct ALT alleles of a fully called genotype, or null."""

    def carried_allele_expr(allele_index: str) -> str:
        is_carried = (
            f"{condition} AND allele1 + allele2 IS NOT NULL AND {allele_index} > 0"
        )
        return f"IF({is_carried}, split_part(alt, ',', {allele_index}), NULL)"

    return with_sql_columns(
        with_alleles(calls),
        carried1=carried_allele_expr("greatest(allele1, allele2)"),
        carried2=carried_allele_expr(
            "IF(allele1 = allele2, 0, least(allele1, allele2))"
        ),
    )


def parse_calls(calls: DataFrame) -> DataFrame:
    """Parse each call's variant type, genotype and metrics into separate columns."""
    return with_metrics(with_alleles(calls)).selectExpr(
        *CALL_KEY,
        "alt",
        "qual",
        f"{VARIANT_TYPE} AS variant_type",
        "allele1",
        "allele2",
        "phased",
        *METRICS.values(),
    )


def hard_filter(calls: DataFrame, rules: Rules = SNP_RULES) -> DataFrame:
    """Set ``filters`` to the sorted, semicolon-separated names of the failed rules, or PASS. No calls are dropped.

    A rule is a failure condition on the calls' columns. It passes if a missing or non-finite value makes it null.
    """
    failed_rules = [
        F.when(F.expr(rule) if isinstance(rule, str) else rule, name)
        for name, rule in sorted(rules.items())
    ]
    evaluated = with_sql_columns(
        calls, reported_qual="qual", qual=finite_or_null("qual")
    ).withColumn("failed", F.concat_ws(";", *failed_rules))
    labelled = with_sql_columns(
        evaluated, qual="reported_qual", filters="IF(failed = '', 'PASS', failed)"
    )
    return labelled.drop("reported_qual", "failed")


def label_snps(calls: DataFrame, rules: Rules = SNP_RULES) -> DataFrame:
    """Select the SNPs from VCF calls and add hard-filter labels based on their ``info`` metrics."""
    return hard_filter(with_metrics(select_variant_type(calls)), rules).drop(
        *METRICS.values()
    )


def exclude_filtered(calls: DataFrame) -> DataFrame:
    """Keep the calls whose ``filters`` is PASS or null (never evaluated)."""
    return (
        with_sql_columns_once(calls, passes="nvl(filters, 'PASS') = 'PASS'")
        .where("passes")
        .drop("passes")
    )


def metric_quantiles(
    calls: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Compute approximate percentiles of QUAL and each metric over all calls, with a rank error of 1 / accuracy."""
    stack_args = ", ".join(
        f"'{key}', {column}"
        for key, column in {"QUAL": finite_or_null("qual"), **METRICS}.items()
    )
    values = with_metrics(calls).selectExpr(
        f"stack({len(METRICS) + 1}, {stack_args}) AS (metric, value)"
    )
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    quantiles = aggregate_by(
        values.where("value IS NOT NULL"),
        ["metric"],
        n_values="count(*)",
        estimates=f"percentile_approx(value, array({fractions}), {accuracy})",
    )
    explode_expr = f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), estimates))"
    return quantiles.selectExpr(
        "metric", "n_values", f"{explode_expr} AS (percentile, estimate)"
    ).select("metric", "percentile", "n_values", "estimate")


def call_summary(
    calls: DataFrame, catalogue: DataFrame, rules: Rules = SNP_RULES
) -> DataFrame:
    """Count calls, SNPs and passing SNPs per sample, with zygosity, Ti/Tv and known alleles for the passing SNPs."""
    known_alleles = aggregate_by(
        catalogue.selectExpr(
            f"{contig_join_key()} AS contig",
            "pos",
            "ref",
            "explode(split(alt, ',')) AS allele",
        ),
        ["contig", "pos", "ref"],
        listed="collect_set(allele)",
    )
    labelled = hard_filter(with_metrics(calls), rules)
    labelled = with_sql_columns(
        labelled,
        contig=contig_join_key(),
        is_snp=IS_SNP,
        passes=f"{IS_SNP} AND filters = 'PASS'",
    )

    def count_carried(condition: str) -> str:
        return " + ".join(
            f"count_if({condition.format(allele=column)})"
            for column in ("carried1", "carried2")
        )

    counts = aggregate_by(
        with_carried_alleles(labelled, "passes").join(
            known_alleles, ["contig", "pos", "ref"], "left"
        ),
        ["sample_id"],
        n_calls="count(*)",
        n_snps="count_if(is_snp)",
        n_pass="count_if(passes)",
        n_het="count(carried1) FILTER (WHERE allele1 != allele2)",
        n_hom_alt="count(carried1) FILTER (WHERE allele1 = allele2)",
        n_transitions=count_carried(
            f"ref || {{allele}} IN ({string_literals(TRANSITIONS)})"
        ),
        n_transversions=count_carried(
            f"ref || {{allele}} NOT IN ({string_literals(TRANSITIONS)})"
        ),
        n_known=count_carried("array_contains(listed, {allele})"),
    )
    return with_sql_columns(counts, ti_tv="try_divide(n_transitions, n_transversions)")
