"""Running user-supplied annotators over every note.

``apply_annotator`` maps a Python annotator over the notes with
``mapInPandas``: ``factory()`` is called once per task (per partition),
so an annotator may load models or side files once and keep its own
state, and rows travel to Python in Arrow batches.  An exception raised
by the annotator fails the task, and the job if retries fail too.

This is the slow path: built-in operators (sections, sentences, spans)
stay in the JVM and should be preferred where they express the rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Annotator = Callable[[int, int | None, str | None], Iterable[tuple]]


def apply_annotator(notes: DataFrame, factory: Callable[[], Annotator], schema: str,
                    columns: tuple[str, ...] = ("doc_id", "doc_type", "text")) -> DataFrame:
    """Rows produced by ``factory()(doc_id, doc_type, text)`` for every note.

    The callable returns zero or more tuples matching ``schema``.
    """
    names = StructType.fromDDL(schema).fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        annotate = factory()
        for batch in batches:
            out = []
            for doc_id, doc_type, text in batch.itertuples(index=False, name=None):
                dt = None if pd.isna(doc_type) else int(doc_type)
                tx = None if text is None or (isinstance(text, float) and pd.isna(text)) else text
                out.extend(annotate(int(doc_id), dt, tx))
            yield pd.DataFrame(out, columns=names)

    return notes.select(*columns).mapInPandas(run, schema)


class TermListAnnotator:
    """Example annotator: whole-word term matches from a side file.

    The side file holds ``term<TAB>label`` lines.  A term matches a run of words
    that are equal to its own in lower case, whatever stands between them; nested
    matches are kept.  The list is read once per task and reused for every note.
    """

    def __init__(self, path: str):
        import regex
        self._word = regex.compile(r"[\p{L}\p{N}]+")
        # First word -> the other words of its terms -> labels.
        self._terms: dict[str, dict[tuple[str, ...], set[str]]] = {}
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                term, _, label = line.rstrip("\n").partition("\t")
                words = [w.lower() for w in self._word.findall(term)]
                if words:
                    self._terms.setdefault(words[0], {}).setdefault(tuple(words[1:]), set()).add(label)

    def __call__(self, doc_id: int, doc_type: int | None, text: str | None):
        found = list(self._word.finditer(text or ""))
        words = [m[0].lower() for m in found]
        for i, word in enumerate(words):
            for rest, labels in self._terms.get(word, {}).items():
                if tuple(words[i + 1:i + 1 + len(rest)]) == rest:
                    begin, end = found[i].start(), found[i + len(rest)].end()
                    for label in sorted(labels):
                        yield (doc_id, label, begin, end, text[begin:end])
