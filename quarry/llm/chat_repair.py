"""Repair of chat turns at least cost, then rendering for training."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table

MERGE, RELABEL, INSERT = 1, 2, 3
# Which role may follow which; "" is the start.  A chat ends with the assistant.
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
ROLES = ("system", "user", "assistant")


def _step(last: str, role: str) -> tuple[int, str, str | None] | None:
    """Cost, action and inserted role of a turn with `role` after a turn with `last`."""
    if role in NEXT[last]:
        return 0, "turn", None
    if role == last:
        return MERGE, "merge", None
    between = next((r for r in reversed(NEXT[last]) if role in NEXT[r]), None)
    return (INSERT, "turn", between) if between else None


def repair(turns: list[tuple[str | None, str | None]]) -> tuple[int, list[tuple[str, str]]]:
    """Cheapest legal chat for (role, text) turns: its cost and its turns.

    Dynamic programming over the role of the last turn; equal costs keep the role that comes first
    in ROLES.  Null texts are empty, unknown or null roles must be relabelled.
    """
    if not turns:
        return 0, []
    best, steps = {"": 0}, []
    for role, _ in turns:
        role, now, back = (role or "").strip().lower(), {}, {}
        for new in ROLES:
            for last, cost in best.items():
                if step := _step(last, new):
                    total = cost + step[0] + RELABEL * (new != role)
                    if new not in now or total < now[new]:
                        now[new], back[new] = total, (last, step[1], step[2])
        best = now
        steps.append(back)
    # A chat that ends with the user, or a lone system turn, gets the missing turns.
    ends = {"assistant": [], "user": ["assistant"], "system": ["user", "assistant"]}
    role = min(best, key=lambda r: (best[r] + INSERT * len(ends[r]), ROLES.index(r)))
    cost, out = best[role] + INSERT * len(ends[role]), [(r, [""]) for r in reversed(ends[role])]
    joined: list[str] = []
    for (_, text), back in zip(reversed(turns), reversed(steps)):
        last, action, inserted = back[role]
        joined.append(text or "")
        if action == "turn":
            out.append((role, joined))
            joined = []
            if inserted:
                out.append((inserted, [""]))
        role = last
    return cost, [(r, "\n".join(reversed(texts))) for r, texts in reversed(out)]


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|{role}|>\n{text}\n" for role, text in turns)


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Return id, n_turns, cost, roles and rendered text of each conversation, repaired.

    Turns are ordered by number, then role and text; exact repeats of a turn count once.  Turns with
    a null id form one conversation.  A conversation is held by one task.
    """

    @F.pandas_udf("cost long, roles array<string>, chat string")
    def run(chats: pd.Series) -> pd.DataFrame:
        rows = []
        for chat in chats:
            cost, fixed = repair([(t["role"], t["text"]) for t in chat])
            rows.append((cost, [r for r, _ in fixed], render(fixed)))
        return pd.DataFrame(rows, columns=["cost", "roles", "chat"])

    chats = turns.select(F.col(id_col).alias("id"), F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")).alias("t"))
    grouped = chats.distinct().groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return grouped.select(F.col("id").alias(id_col), F.size("turns").alias("n_turns"), run("turns").alias("r")).select(id_col, "n_turns", "r.*")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conversation: repair cost, roles and the rendered chat."""
    return format_chats(read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text"))
