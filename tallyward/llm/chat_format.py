"""Chat formatting of turns whose content is a list of typed parts.

A visitor walks the parts of a turn in order.  Texts are copied with control strings escaped, and
each image, audio clip or document leaves a placeholder in the text, plus a record of where it stands,
what it refers to and how many tokens it will expand to.  A turn becomes
``<|im_start|>role\\n...<|im_end|>\\n``; the turns of a conversation, in order, are its training text.

Turns stay separate rows.  A conversation of any length is then read as a stream, never held as a whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.frames import other_columns

PART = "struct<type:string,text:string,uri:string,tokens:long>"
"""``text`` holds a text part's content; ``uri`` and ``tokens`` describe an attachment."""
ATTACHMENT = "struct<position:long,type:string,uri:string,tokens:long>"
TRAINED_ROLE = "assistant"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any ``<|``; :func:`unescape` gives the original back."""
    return re.sub(r"<(!*)\|", r"<!\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<!(!*)\|", r"<\1|", text) if "|" in text else text


class PartVisitor:
    """Flattens the parts of one turn, recording attachments as they are met."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.size = 0
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_attachment)(part)

    def visit_text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def visit_attachment(self, part: dict) -> None:
        """Images, audio, documents, and any type added later, leave ``<|type|>`` in the text."""
        self.attachments.append({"position": self.size, "type": part["type"], "uri": part["uri"],
                                 "tokens": part["tokens"] or 0})
        self.write(f"<|{escape(part['type'])}|>")

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.size += len(piece)


def text_part(text: str) -> Column:
    """A list with the single text part that a plain text column stands for."""
    fields = [F.lit("text").alias("type"), F.col(text).alias("text"),
              F.lit(None).cast("string").alias("uri"), F.lit(None).cast("long").alias("tokens")]
    return F.array(F.struct(*fields))


def format_turns(df: DataFrame, role: str = "role", parts: str = "parts") -> DataFrame:
    """``df`` with ``formatted, loss_start, loss_end, attachments, attachment_tokens`` per turn.

    The loss span (code points within ``formatted``) covers the content of assistant turns and is
    empty in others.  Attachment positions count from the content's start.  A null role or text is
    empty, null parts mean no content, and a part without a type is text.  Columns of ``df`` named
    like an output are replaced.
    """
    output = ["formatted", "loss_start", "loss_end", "attachments", "attachment_tokens"]
    kept = other_columns(df, [*output, parts])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for speaker, content in zip(*(c.to_pylist() for c in batch.columns[-2:]), strict=True):
                visitor = PartVisitor()
                for part in content or ():
                    if part is not None:
                        visitor.visit(part)
                head = "<|im_start|>" + escape(speaker or "").replace("\\", "\\\\").replace("\n", "\\n") + "\n"
                size = visitor.size if speaker == TRAINED_ROLE else 0
                rows.append((head + "".join(visitor.pieces) + "<|im_end|>\n", len(head), len(head) + size,
                             visitor.attachments, sum(a["tokens"] for a in visitor.attachments)))
            columns = list(zip(*rows, strict=True)) or [()] * len(output)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=[*kept, *output])

    attachment = pa.struct([("position", pa.int64()), ("type", pa.string()), ("uri", pa.string()),
                            ("tokens", pa.int64())])
    types = [pa.string(), pa.int64(), pa.int64(), pa.list_(attachment), pa.int64()]
    blank = [F.lit(None).cast(t).alias(c) for c, t in
             zip(output, ["string", "long", "long", f"array<{ATTACHMENT}>", "long"], strict=True)]
    return df.select(*kept, F.col(role).alias("_role"), F.col(parts).cast(f"array<{PART}>").alias("_parts")) \
        .mapInArrow(write, df.select(*kept, *blank).schema)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, unescaped; attachments stay as placeholders."""
    role, content = TURN.fullmatch(formatted).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return unescape(role), unescape(content)


def conversation_digests(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Per conversation, sizes and digests read back from its formatted turns.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn and ``loss_sha256`` all text
    under the loss mask.  Turns are taken by number, nulls first; equal numbers by their formatted text.
    Spark sorts the turns, and a task keeps running digests instead of conversations.  Null
    conversation ids form one conversation.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_row, done = object(), None, []
        for batch in batches:
            for key, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_row is None or key != current:
                    if open_row:
                        done.append(open_row)
                    current, open_row = key, [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                trained = unescape(text[start:end])
                open_row[1] += 1
                open_row[2].update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
                open_row[3] += len(trained)
                open_row[4].update(trained.encode("utf-8", "surrogatepass"))
                open_row[5] += len(text)
            if done:
                yield finished(done)
                done = []
        if open_row:
            yield finished([open_row])

    def finished(rows: list[list]) -> pa.RecordBatch:
        keys, counts, read, chars, trained, sizes = zip(*rows, strict=True)
        return pa.RecordBatch.from_pydict({
            conversation: pa.array(keys, pa.int64()), "n_turns": counts, "turns_sha256": [h.hexdigest() for h in read],
            "loss_chars": chars, "loss_sha256": [h.hexdigest() for h in trained], "formatted_chars": sizes})

    return (turns.select(conversation, turn, "formatted", "loss_start", "loss_end").repartition(conversation)
            .sortWithinPartitions(conversation, turn, "formatted")
            .select(F.col(conversation).cast("long"), "formatted", "loss_start", "loss_end")
            .mapInArrow(digest, f"`{conversation}` long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))
