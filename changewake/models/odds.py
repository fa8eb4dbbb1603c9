"""Compute completion and cancellation probabilities per status with an absorbing Markov chain.

The chain is solved by state elimination: a transition into a state is replaced by that state's
outgoing transitions. This is exact, and its cost does not depend on how often a cycle repeats. Each
iteration eliminates many states at once, least connected first, to limit fill-in (new transitions).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.functions.ids import COMPLETED
from changewake.operators.outcomes import DELETED_STATUS, extract_status_transitions
from changewake.storage import IterationCheckpoint, materialize

ABSORBING_STATES = {"p_completed": COMPLETED, "p_cancelled": DELETED_STATUS}


def compute_outcome_probabilities(records: DataFrame) -> DataFrame:
    """Compute each open status's eventual outcome probabilities from the observed transitions."""
    return compute_absorption_probabilities(
        extract_status_transitions(records).groupBy("from_status", "to_status").count()
    )


def compute_absorption_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Solve the Markov chain defined by ``from_status, to_status, count``.

    Returns ``status, moves_out`` and one probability column per entry in ``ABSORBING_STATES``.
    """
    counts = materialize(
        transition_counts.filter(
            ~F.col("from_status").isin(*ABSORBING_STATES.values())
        ).selectExpr("from_status AS status", "to_status AS target", "count AS weight")
    )
    outgoing_counts = counts.groupBy("status").agg(F.sum("weight").alias("moves_out"))
    open_statuses = outgoing_counts.select(
        F.col("status").alias("target"), F.lit(True).alias("goes_on")
    )
    transition_checkpoint = IterationCheckpoint()
    state_checkpoint = IterationCheckpoint()
    transitions = transition_checkpoint.replace(
        counts.join(open_statuses, "target", "left").fillna({"goes_on": False})
    )
    while not transitions.filter("goes_on").isEmpty():
        transitions = transition_checkpoint.replace(
            _eliminate_states(
                transitions,
                state_checkpoint.replace(_select_states_to_eliminate(transitions)),
            )
        )

    def absorption_probability(state: str) -> Column:
        absorbed_weight = F.sum(F.when(F.col("target") == state, F.col("weight")))
        return F.coalesce(F.try_divide(absorbed_weight, F.sum("weight")), F.lit(0.0))

    probabilities = transitions.groupBy("status").agg(
        *(
            absorption_probability(state).alias(name)
            for name, state in ABSORBING_STATES.items()
        )
    )
    return outgoing_counts.join(probabilities, "status")


def _select_states_to_eliminate(transitions: DataFrame) -> DataFrame:
    """Return ``status, leaving`` for an independent set of states with incoming transitions."""
    exit_weight = F.when(
        ~F.col("target").eqNullSafe(F.col("status")), F.col("weight")
    ).otherwise(0)
    outgoing = transitions.select(
        "status", F.lit(0).alias("into"), exit_weight.alias("weight")
    )
    incoming = transitions.filter("goes_on").select("target", F.lit(1), F.lit(0))
    fill_in = F.sum("into") * F.sum(1 - F.col("into"))
    candidates = (
        outgoing.union(incoming)
        .groupBy("status")
        .agg(fill_in.alias("new_moves"), F.sum("weight").alias("leaving"))
        .filter("new_moves > 0")
    )
    priorities = candidates.select(
        "status", F.struct("new_moves", F.xxhash64("status"), "status")
    )
    deferred = (
        transitions.filter("status != target")
        .join(priorities.toDF("status", "own"), "status")
        .join(priorities.toDF("target", "other"), "target")
        .select(F.greatest("own", "other")["status"].alias("status"))
    )
    return candidates.join(deferred.distinct(), "status", "left_anti").select(
        "status", "leaving"
    )


def _eliminate_states(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Redirect transitions into ``states`` to their successors, weighted by exit probability.

    A state with only a self-loop has no successor, so transitions into it get a null target.
    """
    is_self_loop = F.col("status").eqNullSafe(F.col("target"))
    successors = (
        transitions.join(states, "status")
        .filter(~is_self_loop | (F.col("leaving") == 0))
        .select(
            F.col("status").alias("target"),
            F.struct(
                F.when(~is_self_loop, F.col("target")).alias("target"),
                (F.col("goes_on") & ~is_self_loop).alias("goes_on"),
            ).alias("next"),
            F.try_divide("weight", "leaving").alias("chance"),
        )
    )
    return (
        transitions.join(successors, "target", "left")
        .withColumn("next", F.coalesce("next", F.struct("target", "goes_on")))
        .groupBy("status", "next.target", "next.goes_on")
        .agg(F.sum(F.col("weight") * F.coalesce("chance", F.lit(1.0))).alias("weight"))
    )
