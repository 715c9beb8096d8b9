"""Parse free-form chat transcripts into canonical turns with a line-level hidden Markov model.

A line's hidden state is its speaker role and whether it starts or continues a turn. The observed
features are the line's apparent speaker marker, if any, and its shape. The model is trained on
counts, so it can distinguish "Note:" from a speaker and infer roles for unknown names from turn
order.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.columns import apply_scalar_udf, share, nest_columns, unnest_columns
from cartwright.operators.joins import join_dimension
from cartwright.sources.scratch import materialize

ROLES = ("system", "user", "assistant")
MAX_FEATURES = 20_000
SMOOTHING = 0.1

# A short name between optional leading markup and a colon or bracket: "User:", "**Q:**", "<bot>".
_MARKER_PATTERN = (
    r"^[ \t]*((?:[#>*_\[<(-]{1,4} ?)?)(\p{L}[\p{L}\p{N}_]{0,19}(?: [\p{L}\p{N}]{1,12})?)"
    r"([\])>*_]{0,2}:[*_]{0,2}|[\]>])(?:\s|$)"
)
# State 2r starts a turn for role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)


class SpeakerModel(NamedTuple):
    """HMM transition and emission log-probabilities.

    The last row of `transitions` is the initial state distribution. `emissions` are broadcast. Any
    remaining features are stored in the `rare` DataFrame, with columns `clue` and `scores`.
    """

    transitions: np.ndarray
    emissions: Mapping[str, np.ndarray]
    rare: DataFrame | None = None

    def likeliest_states(self, line_features: Sequence[Sequence[str]]) -> list[int]:
        """Return the Viterbi path given each line's features. Unknown features are ignored."""
        path_scores = self.transitions[-1:]
        backpointers = []
        for features in line_features:
            backpointers.append(path_scores.argmax(axis=0))
            scores = path_scores.max(axis=0) + sum(
                self.emissions.get(feature, 0) for feature in features
            )
            path_scores = scores[:, None] + self.transitions[:-1]
        path = [int(scores.argmax())] if line_features else []
        for prev_states in reversed(backpointers[1:]):
            path.append(int(prev_states[path[-1]]))
        return path[::-1]


def train_speaker_model(
    annotated: DataFrame, max_clues: int = MAX_FEATURES
) -> SpeakerModel:
    """Train a speaker model from state and feature counts over all rows of `annotated`.

    `segments` lists the parts of a transcript in order, each with a `role` and its raw `text`,
    including the marker. Segments with a null text or a role outside `ROLES` are skipped. All
    features are retained: the `max_clues` most frequent in memory, and the rest in a table that
    lasts for the lifetime of the application. With no training examples, the model favours no role
    and parses a transcript as a single turn of the first role.
    """

    def get_segment_states(segment: Column) -> Column:
        start_state = 2 * (F.array_position(F.lit(list(ROLES)), segment.role) - 1)
        return F.transform(
            _split_lines(segment.text), lambda _, i: start_state + (i > 0).cast("int")
        )

    segments = F.filter("segments", lambda s: s.role.isin(*ROLES) & F.isnotnull(s.text))
    labelled = annotated.select(
        F.flatten(
            F.transform(segments, lambda segment: _split_lines(segment.text))
        ).alias("lines"),
        F.flatten(F.transform(segments, get_segment_states)).alias("state"),
    ).withColumns(
        {
            "clues": _extract_line_features(F.col("lines")),
            "origin": F.array_prepend("state", _NUM_STATES),
        }
    )
    lines = labelled.select(F.inline(F.arrays_zip("origin", "state", "clues"))).dropna()
    observations = lines.select(
        "origin", "state", F.posexplode("clues").alias("kind", "clue")
    )
    counts = materialize(observations.groupBy(observations.columns).count(), "clues")

    transition_counts = np.zeros((_NUM_STATES + 1, _NUM_STATES))
    line_counts = counts.filter("kind = 0")
    for prev_state, state, count in (
        line_counts.groupBy("origin", "state").sum("count").collect()
    ):
        transition_counts[prev_state, state] = count
    counts_by_state = [
        F.sum(F.col("count") * (F.col("state") == s).cast("int"))
        for s in range(_NUM_STATES)
    ]
    state_totals = transition_counts.sum(axis=0).tolist()
    feature_total = F.sum("count")
    scores = (
        F.log((n + feature_total / sum(state_totals)) / (total + 1))
        for n, total in zip(counts_by_state, state_totals)
    )
    features = counts.groupBy("clue").agg(
        F.array(*scores).alias("scores"), feature_total.alias("total")
    )
    ranked = features.orderBy(F.desc("total"), "clue").drop("total")
    top_features = ranked.limit(max_clues + 1).collect()
    rare_features = None
    emissions = {
        feature: np.array(scores) for feature, scores in top_features[:max_clues]
    }
    if len(top_features) > max_clues:
        remaining = features.join(
            F.broadcast(ranked.limit(max_clues)), "clue", "left_anti"
        )
        rare_features = materialize(remaining.drop("total"), "rare-clues")
    prev_state, state = np.indices(transition_counts.shape)
    is_valid_transition = (state % 2 == 0) | (state // 2 == prev_state // 2)
    weights = (transition_counts + SMOOTHING * (1 + state % 2)) * is_valid_transition
    with np.errstate(divide="ignore"):
        return SpeakerModel(
            np.log(weights / weights.sum(axis=1, keepdims=True)),
            emissions,
            rare_features,
        )


def format_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Parse each full `transcript`, adding its `turns` (role and text) and the rendered `chat`.

    Speaker markers and surrounding whitespace are stripped from each turn. A null or blank
    transcript has no turns and an empty chat. Ties between equally likely parses are broken by the
    order of `ROLES`. Rows are parsed independently, so duplicate rows and null ids need no special
    handling. No shuffle is needed unless the model has `rare` features.
    """
    broadcast_model = share(transcripts.sparkSession, model._replace(rare=None))

    def decode(row: dict) -> list[int]:
        local_model = broadcast_model.value
        if row.get("rare"):
            rare_emissions = {
                entry["clue"]: np.array(entry["scores"]) for entry in row["rare"]
            }
            local_model = local_model._replace(
                emissions=ChainMap(local_model.emissions, rare_emissions)
            )
        return local_model.likeliest_states(row["clues"])

    trimmed = _trim_whitespace(F.col("transcript").cast("string"))
    df = nest_columns(
        transcripts,
        lines=F.when(trimmed != "", _split_lines(trimmed)).otherwise(F.array()),
    )
    observations = F.struct(_extract_line_features(F.col("lines")).alias("clues"))
    if model.rare is not None:
        df = _with_rare_features(df, model.rare)
        observations = observations.withField("rare", F.col("rare"))
    states = apply_scalar_udf(decode, observations, "array<int>")
    turn_starts = F.array_compact(
        F.transform("states", lambda state, i: F.when(state % 2 == 0, i))
    )

    def build_turn(start: Column, turn_index: Column) -> Column:
        stop = F.coalesce(F.get("openings", turn_index + 1), F.size("lines"))
        raw_text = F.array_join(F.slice("lines", start + 1, stop - start), "\n")
        role = F.lit(list(ROLES))[F.shiftright(F.col("states")[start], 1)]
        text = _trim_whitespace(F.regexp_replace(raw_text, _MARKER_PATTERN, ""))
        return F.struct(role.alias("role"), text.alias("text"))

    df = df.withColumn("states", states).withColumn("openings", turn_starts)
    df = df.withColumn("turns", F.transform("openings", build_turn))
    return unnest_columns(df, turns=F.col("turns"), chat=render_chat(F.col("turns")))


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping any ChatML delimiters that appear in the text."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn.text, r"<\|(im_start|im_end)\|>", "< |$1|>")
        return F.format_string("<|im_start|>%s\n%s<|im_end|>\n", turn.role, text)

    return F.array_join(F.transform(turns, render_turn), "")


def _with_rare_features(df: DataFrame, rare_features: DataFrame) -> DataFrame:
    """Add a `rare` column with the rare features of each row's `lines` and their scores.

    Rows whose lines have the same hash share one list. Hash collisions are harmless because each
    row looks up only its own features.
    """
    df = df.withColumn("key", F.xxhash64("lines"))
    features = F.array_distinct(F.flatten(_extract_line_features(F.col("lines"))))
    row_features = materialize(
        df.select("key", F.explode(features).alias("clue")), "wanted-clues"
    )
    matched = join_dimension(
        row_features, rare_features, "clue", spread_by="key", how="inner"
    )
    features_by_key = matched.groupBy("key").agg(
        F.collect_set(F.struct("clue", "scores")).alias("rare")
    )
    # Cast to string because the caller's columns may contain maps, which cannot be hashed.
    return join_dimension(
        df,
        materialize(features_by_key, "found-clues"),
        "key",
        F.col("row").cast("string"),
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\r?\n")


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def _extract_line_features(lines: Column) -> Column:
    """Return the model's features for each line as an array of strings."""

    def extract_features(line: Column, index: Column) -> Column:
        prefix, name, suffix = (
            F.regexp_extract(line, _MARKER_PATTERN, group) for group in (1, 2, 3)
        )
        last_char = F.right(_trim_whitespace(line), F.lit(1))
        features = {
            "name": F.lower(name),
            "frame": F.concat(prefix, suffix),
            "length": F.floor(F.log2(F.length(line) + 1)),
            "ending": F.when(last_char.isin(".", "?", "!", ":"), last_char),
            "after_blank": F.coalesce(
                _trim_whitespace(F.get(lines, index - 1)) == "", F.lit(True)
            ),
        }
        return F.array(
            *(F.concat_ws("=", F.lit(key), value) for key, value in features.items())
        )

    return F.transform(lines, extract_features)
