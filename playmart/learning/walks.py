"""Chapter completion probability from each checkpoint, modelled as an absorbing Markov chain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
)

from playmart.functions.ratios import sum_if
from playmart.models.subsets import distinct_events, has_event_name, placed_events
from playmart.operators.joins import lookup
from playmart.operators.running import (
    RunningAggregate,
    time_chunks,
    with_running_aggregates,
)
from playmart.storage.scratch import materialize

TOLERANCE = 1e-12

# This order also breaks ties between events with the same timestamp.
_TRANSITION_EVENTS = ("checkpoint_reached", "chapter_completed", "game_closed")


def compute_completion_probabilities(events: DataFrame) -> DataFrame:
    """Compute, per checkpoint, the probability of completing a chapter before closing the game.

    Transition probabilities are the observed frequencies across all players. Each self-join squares
    the transition matrix, so a million steps take twenty joins. Iteration stops once the unabsorbed
    probability mass is negligible relative to every checkpoint's completion probability.
    """
    transition_counts = materialize(count_transitions(events))
    transitions = _remove_self_loops(
        transition_counts.withColumnRenamed("moves", "chance")
    )
    completion_prob = sum_if(col("completes"), "chance")
    transient_prob = sum_if(isnotnull("next_checkpoint"), "chance")
    not_converged = (
        transient_prob > TOLERANCE * greatest(completion_prob, lit(TOLERANCE))
    ).alias("unsettled")
    while (
        not transitions.groupBy("checkpoint_id")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    ):
        transitions = _remove_self_loops(_doubled(transitions))
    visits = transition_counts.groupBy("checkpoint_id").agg(
        F.sum("moves").alias("visits")
    )
    capped_prob = least(completion_prob, lit(1.0)).alias("completion_probability")
    return visits.join(
        transitions.groupBy("checkpoint_id").agg(capped_prob), "checkpoint_id"
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from each checkpoint to a ``next_checkpoint`` or an absorbing state.

    A null ``next_checkpoint`` means the player completed the chapter (``completes``), closed the
    game, or has no further events.
    """
    steps = placed_events(events).filter(has_event_name(*_TRANSITION_EVENTS))
    steps = distinct_events(steps, ["checkpoint_id"], of=["checkpoint_reached"])
    event_ordinal = array_position(
        lit(list(_TRANSITION_EVENTS)), col("event_name")
    ).alias("kind")
    steps = materialize(
        steps.filter(
            ~has_event_name("checkpoint_reached") | isnotnull("checkpoint_id")
        ).select("player_id", "event_at", event_ordinal, "checkpoint_id")
    )
    sort_keys = ("event_at", "kind", "checkpoint_id")
    next_event = RunningAggregate(
        F.min, struct(*sort_keys), backward=True, exclusive=True
    )
    completes_chapter = col("next.kind").eqNullSafe(
        _TRANSITION_EVENTS.index("chapter_completed") + 1
    )
    return (
        with_running_aggregates(
            steps, ["player_id"], sort_keys, time_chunks("event_at"), next=next_event
        )
        .dropna(subset="checkpoint_id")
        .groupBy(
            "checkpoint_id",
            col("next.checkpoint_id").alias("next_checkpoint"),
            completes_chapter.alias("completes"),
        )
        .agg(count("*").alias("moves"))
    )


def _remove_self_loops(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay absorption, and renormalise the remaining probabilities.

    Every player's event sequence is finite, so each checkpoint has at least one other transition.
    """
    weight = F.sum("chance")
    return materialize(
        transitions.filter("chance > 0 AND NOT checkpoint_id <=> next_checkpoint")
        .groupBy("checkpoint_id", "next_checkpoint", "completes")
        .agg(
            (weight / F.sum(weight).over(Window.partitionBy("checkpoint_id"))).alias(
                "chance"
            )
        )
    )


def _doubled(transitions: DataFrame) -> DataFrame:
    """Self-join transitions into two-step paths, keeping those into absorbing states unchanged."""
    next_transitions = transitions.select(
        col("checkpoint_id").alias("next_checkpoint"), struct("*").alias("on")
    )
    return lookup(transitions, next_transitions, ["next_checkpoint"]).select(
        "checkpoint_id",
        "on.next_checkpoint",
        coalesce("on.completes", "completes").alias("completes"),
        (col("chance") * coalesce("on.chance", lit(1))).alias("chance"),
    )
