"""Rebuild conversations from their event logs and render them for training. Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that steer a model, as regular expressions without their first character: this template's
# marks and those of other common ones. Texts must not hold them unescaped.
_CONTROL = r"(?:\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>)"


def escape(text: str) -> str:
    """SQL that puts a backslash after the first character of every control string, also of an escaped one."""
    return rf"regexp_replace({text}, r'([<\[])(?=\\*+{_CONTROL})', r'$1\\')"


def unescape(text: str) -> str:
    """SQL that undoes ``escape``."""
    return rf"regexp_replace({text}, r'([<\[])\\(?=\\*+{_CONTROL})', '$1')"


def events_of_turns(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Finished turns ``(turn, role, text)`` as an event log, one ``start`` event each.

    Rows with the same turn number follow each other by role and text, nulls first.
    """
    order = Window.partitionBy(conversation).orderBy("turn", "role", "text")
    return turns.select(
        F.col(conversation), F.row_number().over(order).cast("long").alias("message"), "role", "text"
    ).select(conversation, F.col("message").alias("seq"), "message", F.lit("start").alias("kind"), "role", "text")


def final_messages(events: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``(<conversation>, message, role, text)``: what an event log leaves of each message.

    Events have ``seq`` (their order in the conversation), ``message`` (its number),
    ``kind``, ``role`` and ``text``. A ``start`` begins a message, a ``delta`` adds to it,
    an ``edit`` replaces its text, and ``regenerate`` begins it anew and drops the
    messages after it that were there by then; only a new ``start`` brings one of them back. Events may arrive in any order; one
    that arrives twice counts once. A null text adds nothing, a null role keeps the
    message's earlier one, and other kinds are ignored.

    Events are first gathered for each message, not for a whole conversation.
    """
    known = events.where("kind in ('start', 'delta', 'edit', 'regenerate')")
    log = known.groupBy(conversation, "message").agg(
        F.array_sort(F.collect_set(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))).alias("log"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("since"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("_anew"),
        F.coalesce(F.max(F.when(F.col("kind").isin("start", "regenerate"), F.col("seq"))), F.min("seq")).alias("_begun"),
    )
    earlier = Window.partitionBy(conversation).orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (
        log.withColumn("_dropped", F.max("_anew").over(earlier))
        .where("_dropped is null or _begun > _dropped")
        .select(conversation, "message", "role", F.expr(
            "array_join(transform(filter(log, e -> since is null or e.seq >= since), e -> e.text), '')").alias("text"))
    )


def render(messages: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``(<conversation>, formatted, loss)``: one training text for each conversation.

    Each turn is its mark, the role, the text and an end mark; control strings in
    roles and texts are escaped. ``loss`` lists the stretches to learn from, one for
    each assistant text: the turn (from 0), the first character after the turn's
    mark, and the length. Null roles and texts are empty.
    """
    turns = messages.select(conversation, "message", F.coalesce("role", F.lit("")).alias("role"),
                            F.expr(escape("coalesce(role, '')")).alias("_role"), F.expr(escape("coalesce(text, '')")).alias("_text"))
    gathered = turns.groupBy(conversation).agg(F.array_sort(F.collect_list(F.struct("message", "role", "_role", "_text"))).alias("_turns"))
    return gathered.select(
        conversation,
        F.expr(f"array_join(transform(_turns, t -> concat('{TURN}', t._role, '{BODY}', t._text, '{END}')), '')").alias("formatted"),
        F.expr(f"""filter(transform(_turns, (t, i) -> if(t.role = 'assistant', named_struct(
            'turn', i, 'start', length(t._role) + {len(BODY)}, 'length', length(t._text)), null)), x -> x is not null)""").alias("loss"),
    )


def read_back(rendered: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``(<conversation>, turns, learned, formatted_chars)`` from rendered texts.

    ``turns`` has role and text of each turn, ``learned`` the texts under the loss mask, all unescaped.
    """
    turn, body = TURN.replace("|", r"\|"), BODY.replace("|", r"\|")
    return (
        rendered.withColumn("_parts", F.expr(f"slice(split(formatted, r'{turn}', -1), 2, 2147483647)"))
        .select(
            conversation,
            F.expr(f"""transform(transform(_parts, p -> split(left(p, length(p) - {len(END)}), r'{body}', 2)), p ->
                named_struct('role', {unescape('p[0]')}, 'text', {unescape('p[1]')}))""").alias("turns"),
            F.expr(f"transform(loss, x -> {unescape('substring(_parts[x.turn], x.start + 1, x.length)')})").alias("learned"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Render every conversation of ``(turn, role, text)`` rows and digest what its training text says.

    Rows with a null conversation are one conversation.
    """
    back = read_back(render(final_messages(events_of_turns(turns, conversation), conversation), conversation), conversation)
    learned = F.array_join("learned", "")
    return back.select(
        conversation, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
