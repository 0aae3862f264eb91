"""Rebuild chat transcripts from an event log and render them for training, with a loss mask.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of its target message, a sequence
number ``seq``, a ``kind``, a ``role`` and a ``text``. The event kinds are:

- ``message``, ``edit`` and ``regenerate``: overwrite the message text.
- ``delta``: append to the message text.
- ``delete``: remove the message and ignore later deltas until it is overwritten.

The log is shuffled once, by conversation. Long conversations are split into *parts* of consecutive
turns that are aggregated and rendered in separate tasks, and messages with very many events are
compacted before the shuffle. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.groups import Groups, per_group

_REPLACING_KINDS = ("message", "edit", "regenerate", "delete")
_ESCAPE = "\\"
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped so that content cannot be mistaken for a marker: backslashes are
    doubled, and one is inserted after the first character of each marker or ``reserved`` string.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Special tokens used by common tokenizers and templates.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        controls = self.control_strings
        first_chars = {control[:1] for control in controls}
        if any(len(control) < 2 or _ESCAPE in control for control in controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        if any(first_chars & set(control[1:]) for control in controls):
            raise ValueError(
                "a character that opens a control string must not occur inside one"
            )
        if any(
            sum(other.startswith(control) for other in controls) > 1
            for control in controls
        ):
            raise ValueError("no control string may begin with another")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All markers and reserved strings that need escaping."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Make a text free of control strings."""
        text = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE * 2))
        for control in self.control_strings:
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + _ESCAPE + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered turns into an array of structs with ``role`` and ``text`` fields."""

        def parse_turn(rendered: Column) -> Column:
            body = F.substring_index(rendered, self.turn_end, 1)
            return F.struct(
                self.unescape(F.substring_index(body, self.role_end, 1)).alias("role"),
                self.unescape(F.substring_index(body, self.role_end, -1)).alias("text"),
            )

        segments = F.split(formatted, rf"\Q{self.turn_start}\E")
        return F.transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate the text covered by the loss mask, without separators, and unescape it."""
        texts = F.transform(
            loss_spans, lambda span: formatted.substr(span.start + 1, span.length)
        )
        return self.unescape(F.array_join(texts, ""))


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render conversations from an event log. See ``fold_events`` and ``render_messages``."""
    return render_messages(fold_events(events, turns_per_part), template, loss_roles)


def fold_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events are deduplicated and applied in ``seq`` order, nulls first. Ties are broken by applying
    deltas last, then by kind, role and text. Extra columns and events with a null or unknown kind
    are ignored. A message may consist only of deltas. Null text is treated as empty. The role is
    the latest non-null one, defaulting to an empty string. Null ids and turns are valid key values.
    An empty log yields no messages.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    valid_events = events.filter(F.col("kind").isin("delta", *_REPLACING_KINDS))
    log = valid_events.select(
        "conv_id", part, "turn", "message_id", "seq", "kind", "role", "text"
    )
    keyed = log.withColumn("message", F.struct(*_MESSAGE_KEY))
    log = per_group(keyed, ["message"], _compact_hot_messages).drop("message")

    is_overwrite = F.col("kind") != "delta"
    latest_first_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        F.desc("seq"), is_overwrite, F.desc("kind"), F.desc("role"), F.desc("text")
    )
    newer_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        log.repartition(*_PART_KEY)
        .distinct()
        .withColumns(
            {
                "age": F.row_number().over(latest_first_window),
                "live": F.count_if(is_overwrite).over(newer_window) == 0,
            }
        )
    )

    # Collect only events that have not been superseded, so message history can be arbitrarily long.
    fragments = F.collect_list(F.when(F.col("live"), F.struct("age", "text")))
    messages = ranked.groupBy(*_MESSAGE_KEY).agg(
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("age"))).alias("role"),
        F.array_join(F.sort_array(fragments, asc=False).text, "").alias("text"),
        F.expr("bool_or(live and kind = 'delete')").alias("deleted"),
    )
    return messages.filter("not deleted").drop("deleted").fillna({"role": ""})


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with ``formatted`` text and ``loss_spans``.

    Each span covers the escaped text of one message whose role is in ``loss_roles``, with a 0-based
    ``start`` and a ``length`` in code points. Messages are ordered by turn (nulls last), role and
    text. Concatenating the parts in order, null part last, gives the full conversation.
    """
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    turns = messages.withColumns(
        {"header": header, "body": template.escape(F.col("text"))}
    )
    turns = turns.withColumn(
        "rendered", F.concat("header", "body", F.lit(template.turn_end))
    )

    part_window = Window.partitionBy(*_PART_KEY).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    offset = F.sum(F.length("rendered")).over(
        part_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = turns.withColumn("offset", F.zeroifnull(offset))

    start = F.col("offset") + F.length("header")
    span = F.struct(start.alias("start"), F.length("body").alias("length"))
    rendered = F.sort_array(F.collect_list(F.struct("offset", "rendered"))).rendered
    spans = F.sort_array(F.collect_list(F.when(F.col("role").isin(*loss_roles), span)))
    return with_offsets.groupBy(*_PART_KEY).agg(
        F.array_join(rendered, "").alias("formatted"), spans.alias("loss_spans")
    )


def _compact_hot_messages(events: DataFrame, messages: Groups) -> DataFrame:
    """Drop duplicate and superseded events for messages with too many events for one task."""
    if messages.fit_in_a_task:
        return events
    with_cutoffs = messages.with_totals(
        events,
        replaced_at=F.expr("max(seq) filter (where kind != 'delta')"),
        named_at=F.expr("max(seq) filter (where role is not null)"),
    )
    compacted = with_cutoffs.filter(
        "(seq < replaced_at and (role is null or seq < named_at)) is not true"
    )
    return compacted.select(events.columns).distinct()
