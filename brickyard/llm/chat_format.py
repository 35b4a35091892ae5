"""Chat turns as marked-up training text, checked by reading it back.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. Every rendered turn is parsed again; when
the parser does not give back the same role and text, because the text holds
control strings of its own, the text is escaped and checked once more. So
ordinary texts stay as they are, and no text can open or close a turn. The
parser takes no marker inside a text, whatever follows it, as other readers
may look for the markers alone.

Escaping puts a backslash between ``<`` and ``|``, and one more where there
are some already; reading takes one away. The loss mask covers the assistant's
texts, without their markers.

Turns are rendered row by row and joined in order by whoever reads them, so a
conversation of any length needs no more memory than one turn.

Defined cases: a null role or text is written as an empty one; turns with
equal or null numbers are ordered by role and text, nulls first; repeated rows
are turns of their own; an empty table stays empty. ``render`` keeps all other
columns and replaces those named like an output.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
ROLE_ESCAPES = {"\\": "\\\\", "\n": "\\n", "<": "\\l"}
ROLE_READ = {written[1]: plain for plain, written in ROLE_ESCAPES.items()}
TURN = re.compile(re.escape(START) + r"([^\n<]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(rendered: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and the written text's start and end for each turn; an error if anything is left over."""
    turns, at = [], 0
    while at < len(rendered):
        found = TURN.match(rendered, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        if START in found[2] or END in found[2]:
            raise ValueError(f"a marker inside the text of the turn at character {at}")
        role = re.sub(r"\\(.)", lambda m: ROLE_READ[m[1]], found[1])
        turns.append((role, unescape(found[2]), *found.span(2)))
        at = found.end()
    return turns


def reads_back(rendered: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(rendered)] == [(role, text)]
    except ValueError:
        return False


def render_turn(role: str, text: str) -> str:
    """One turn, escaped only if it would not read back otherwise."""
    head = START + "".join(ROLE_ESCAPES.get(c, c) for c in role) + "\n"
    for written in (text, escape(text)):
        if reads_back(rendered := f"{head}{written}{END}\n", role, text):
            return rendered
    raise ValueError("the turn does not read back")


def render(df: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """``df`` with each turn's ``formatted`` text and its loss mask: ``loss_start`` and ``loss_end``, in
    characters of ``formatted``, both 0 for roles that are not trained on."""
    kind = pa.struct([("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    @F.arrow_udf("struct<formatted: string, loss_start: bigint, loss_end: bigint>")
    def rendered(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for roles, texts in batches:
            rows = []
            for r, t in zip(roles.to_pylist(), texts.to_pylist()):
                out = render_turn(r or "", t or "")
                start, end = parse(out)[0][2:] if r == TRAINED_ROLE else (0, 0)
                rows.append({"formatted": out, "loss_start": start, "loss_end": end})
            yield pa.array(rows, kind)

    done = df.withColumn("_turn", rendered.asNondeterministic()(F.col(role), F.col(text)))
    return done.withColumns({f.name: F.col("_turn")[f.name] for f in kind}).drop("_turn")


def digest(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """What the formatted conversations say when read back: one row per conversation.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask.
    Rows arrive sorted, so a task holds running digests, not conversations; a
    digest over a whole conversation is a chain, and so one task's work.
    """
    out = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def closed() -> dict:
            n, turns, chars, loss, size = state
            return {"conv_id": current[0], "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": size}

        names = [part.split()[0] for part in out.split(", ")]
        kinds = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
        for batch in batches:
            rows = []
            for conv, text, start, end in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if current != (conv,):
                    if current:
                        rows.append(closed())
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                masked = unescape(text[start:end])
                state[2] += len(masked)
                state[3].update(masked.encode())
                state[4] += len(text)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kinds)
        if current:
            yield pa.RecordBatch.from_pylist([closed()], kinds)

    keyed = formatted.select(F.col(conversation).cast("bigint").alias("conv_id"), F.col("formatted"), "loss_start",
                             "loss_end", F.col(turn).alias("turn"))
    return (keyed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, out))
