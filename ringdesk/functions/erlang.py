"""The Erlang C queueing formula as a column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringdesk.functions.columns import alias_columns

# Start the recurrence this many standard deviations below the load so its initial error decays.
WARMUP_FACTOR = 8


def required_staff(
    load: Column, handle_seconds: Column, target_level: float, target_seconds: float
) -> Column:
    """Find the fewest agents needed to answer `target_level` of calls within `target_seconds`.

    Returns a struct of `required_agents`, `wait_probability` and `service_level`. The load must be
    positive. The blocking probability uses the Erlang B recurrence to avoid powers and factorials.
    Only agent counts near the load are evaluated, so the cost is O(sqrt(load)).
    """
    if not 0 <= target_level < 1:
        raise ValueError("the target share must be at least 0 and below 1")
    # A Poisson tail bound caps the search at an agent count that meets the target with zero wait.
    tail_exponent = 2 - math.log(1 - target_level)
    min_agents = F.greatest(F.floor(load - WARMUP_FACTOR * F.sqrt(load)), F.lit(1))
    max_agents = F.ceil(load + F.sqrt(2 * tail_exponent * load) + tail_exponent)

    def build_state(
        agents: Column, blocking_prob: Column, wait_prob: Column, service_level: Column
    ) -> Column:
        return F.struct(
            *alias_columns(
                required_agents=agents,
                wait_probability=wait_prob,
                service_level=service_level,
            ),
            blocking_prob.alias("blocking"),
        )

    def add_agent(acc: Column, agents: Column) -> Column:
        blocking_prob = load * acc.blocking / (agents + load * acc.blocking)
        wait_prob = F.try_divide(
            agents * blocking_prob, agents - load * (1 - blocking_prob)
        )
        late_prob = wait_prob * F.exp((load - agents) * target_seconds / handle_seconds)
        service_level = F.when(agents > load, 1 - late_prob)
        is_target_met = acc.service_level >= target_level
        return F.when(is_target_met, acc).otherwise(
            build_state(agents, blocking_prob, wait_prob, service_level)
        )

    null_double = F.lit(None).cast("double")
    initial_state = build_state(
        F.lit(0).cast("bigint"), F.lit(1.0), null_double, null_double
    )
    return F.aggregate(
        F.sequence(min_agents, max_agents),
        initial_state,
        add_agent,
        lambda acc: acc.dropFields("blocking"),
    )
