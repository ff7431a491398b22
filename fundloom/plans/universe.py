"""Select the universe of funds to compare."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fundloom.operators import similarity, units
from fundloom.operators.metrics import with_returns
from fundloom.operators.splits import adjust_for_splits
from fundloom.schemas import FUND_UNITS, FUND_UNIVERSE
from fundloom.session import checkpoint
from fundloom.sources.inputs import Inputs
from fundloom.sources.lake import Layer


def refresh_fund_universe(
    inputs: Inputs, layer: Layer, as_of: date, funds_per_category: int = 5
) -> DataFrame:
    """Overwrite the fund universe with each category's largest distinct funds, and return them with their sizes.

    Sizes are computed at ``as_of``. Near-duplicate funds are identified from the latest year of prices.
    """
    return_vectors_df = similarity.build_return_vectors(
        with_returns(adjust_for_splits(inputs.prices, inputs.dividends))
    )
    sizes_df = units.compute_fund_sizes(inputs.prices, inputs.read(FUND_UNITS), as_of)
    similarity_groups_df = similarity.lookalike_groups(return_vectors_df)
    selected_df = checkpoint(
        units.select_largest_distinct_funds(
            inputs.funds, sizes_df, similarity_groups_df, funds_per_category
        )
    )
    layer.create().replace_table(FUND_UNIVERSE, selected_df)
    return selected_df
