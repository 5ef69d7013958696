"""Employment by municipality and industry section.

Each `stock_and_flows` parameter expects the output of `industry_stock_and_flows`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.config import Run
from stockflow.functions.codes import state_of
from stockflow.functions.columns import snap_to_zero, sums
from stockflow.functions.months import year_of
from stockflow.operators.joins import grand_total
from stockflow.plans import census, panel
from stockflow.plans.lookups import code_labels, section_descriptions, with_section

LOCAL_INDUSTRY_KEYS = ("id_municipio", "secao")
# Maps each census code column to its label column.
LABEL_COLUMNS = {
    "sexo": "sexo_label",
    "raca_cor": "raca_label",
    "grau_instrucao_apos_2005": "grau_label",
}
_ZERO_TOLERANCE = 1e-6


def labelled_census_counts(
    links: DataFrame, code_dictionary: DataFrame, industry_lookup: DataFrame, run: Run
) -> DataFrame:
    """Count active links by state, section and demographic labels; unmatched codes map to null."""
    counts = (
        census.active_links(links, run.census_year, run.state)
        .groupBy("sigla_uf", "cnae_2_subclasse", *LABEL_COLUMNS)
        .agg(F.count("*").alias("links"))
    )
    for code_col, label_col in LABEL_COLUMNS.items():
        counts = counts.join(
            code_labels(code_dictionary, code_col, label_col), code_col, "left"
        )
    group_cols = ("sigla_uf", "secao", *LABEL_COLUMNS.values())
    return (
        with_section(counts, industry_lookup)
        .groupBy(*group_cols)
        .agg(*sums("links"))
        .join(section_descriptions(industry_lookup), "secao", "left")
        .select(*group_cols, "descricao_secao", "links")
    )


def industry_baseline(
    links: DataFrame, industry_lookup: DataFrame, run: Run
) -> DataFrame:
    """Aggregate census employment by municipality and subclass, and add the industry section.

    Links are aggregated before the lookup, so a dominant industry cannot skew the join.
    """
    counts = (
        census.recode_active_links(links, run.census_year, run.state)
        .groupBy("id_municipio", "cnae_2_subclasse")
        .agg(*sums("estoque"))
    )
    return with_section(counts, industry_lookup)


def industry_stock_and_flows(
    movements: DataFrame, links: DataFrame, industry_lookup: DataFrame, run: Run
) -> DataFrame:
    """Return the run's opening stock and flows by municipality and section."""
    return panel.build_ledger(
        movements,
        industry_baseline(links, industry_lookup, run),
        run,
        LOCAL_INDUSTRY_KEYS,
    )


def industry_stock_panel(stock_and_flows: DataFrame, run: Run) -> DataFrame:
    """Build the monthly panel by municipality and section."""
    return panel.roll_forward(stock_and_flows, run, LOCAL_INDUSTRY_KEYS)


def _growth_rate(opening: Column, closing: Column) -> Column:
    return F.coalesce(F.try_divide(closing - opening, opening), F.lit(0.0))


def shift_share(stock_and_flows: DataFrame, run: Run) -> DataFrame:
    """Decompose each municipality's employment change over the run into three additive effects.

    The national effect is the change expected from national growth alone, the industry-mix effect
    comes from its mix of faster- and slower-growing sections, and the local effect is the residual.
    """
    stocks = stock_and_flows.groupBy(*LOCAL_INDUSTRY_KEYS).agg(
        panel.stock_at_month_end(run.opening_month).alias("opening_stock"),
        panel.stock_at_month_end(run.months.last).alias("closing_stock"),
    )
    opening = F.col("opening_stock")
    closing = F.col("closing_stock")
    section_window = Window.partitionBy("secao")
    growth_rates = {
        "country_rate": stocks.agg(
            _growth_rate(F.sum(opening), F.sum(closing))
        ).scalar(),
        "section_rate": _growth_rate(
            F.sum(opening).over(section_window), F.sum(closing).over(section_window)
        ),
    }
    national_effect = F.sum(opening * F.col("country_rate"))
    mix_effect = F.sum(opening * (F.col("section_rate") - F.col("country_rate")))
    local_effect = F.sum(closing) - F.sum(opening) - national_effect - mix_effect
    return (
        stocks.withColumns(growth_rates)
        .groupBy("id_municipio")
        .agg(
            *sums("opening_stock", "closing_stock"),
            snap_to_zero(national_effect, _ZERO_TOLERANCE).alias("national_effect"),
            snap_to_zero(mix_effect, _ZERO_TOLERANCE).alias("mix_effect"),
            snap_to_zero(local_effect, _ZERO_TOLERANCE).alias("local_effect"),
        )
    )


def location_quotients(stock_and_flows: DataFrame, run: Run) -> DataFrame:
    """Compute the ratio of each section's local to national employment share at the run's end.

    `concentration` is the municipality's Herfindahl index. Only positive stocks are included.
    """
    stocks = (
        stock_and_flows.dropna(subset=list(LOCAL_INDUSTRY_KEYS))
        .groupBy(*LOCAL_INDUSTRY_KEYS)
        .agg(panel.stock_at_month_end(run.months.last).alias("estoque"))
        .filter(F.col("estoque") > 0)
    )
    municipality_window = Window.partitionBy("id_municipio")
    section_window = Window.partitionBy("secao")
    local_share = F.col("local_share")
    return (
        stocks.withColumn("national_total", grand_total(stocks, "estoque"))
        .withColumn(
            "national_share",
            F.sum("estoque").over(section_window) / F.col("national_total"),
        )
        .withColumn(
            "local_share", F.col("estoque") / F.sum("estoque").over(municipality_window)
        )
        .select(
            *LOCAL_INDUSTRY_KEYS,
            "estoque",
            local_share,
            (local_share / F.col("national_share")).alias("quotient"),
            F.sum(local_share * local_share)
            .over(municipality_window)
            .alias("concentration"),
        )
    )


def job_reallocation(movements: DataFrame, run: Run) -> DataFrame:
    """Compute gross job flows and net job change per state and year.

    `created` sums the gains of the state's expanding local industries (municipality and section),
    and `destroyed` the losses of contracting ones. `excess_reallocation` is the creation and
    destruction that cancel out, and `churn` counts offsetting hires and separations within a local
    industry.
    """
    gain = F.greatest("saldo", F.lit(0))
    loss = F.greatest(-F.col("saldo"), F.lit(0))
    return (
        panel.flow_entries(movements, run, LOCAL_INDUSTRY_KEYS)
        .groupBy(*LOCAL_INDUSTRY_KEYS, year_of("ano_mes").alias("ano"))
        .agg(*sums("admitido", "demitido", "saldo"))
        .groupBy(state_of().alias("state"), "ano")
        .agg(
            *sums("saldo"),
            F.sum(gain).alias("created"),
            F.sum(loss).alias("destroyed"),
            (2 * F.least(F.sum(gain), F.sum(loss))).alias("excess_reallocation"),
            F.sum(F.col("admitido") - F.col("demitido") - gain - loss).alias("churn"),
        )
    )
