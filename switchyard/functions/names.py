"""Replacement of known names in free text, at a cost that does not depend on how many names there are."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names and aliases are shipped to every worker; a list beyond this size is refused.
MAX_NAME_BYTES = 256 * 1024 * 1024


class NameReplacer:
    """Replaces names one after another, longest first (ties in code-point order), each in the result of those before.

    One scan finds all names in a text. The first of them in that order is
    replaced, and the new text is scanned again for names that come later, as
    aliases may complete them. So a text costs one scan per name it holds.
    """

    def __init__(self, names: Iterable[tuple[str, str]]):
        self.names = sorted(names, key=lambda n: (-len(n[0]), n[0]))
        self.found = ahocorasick.Automaton()
        for order, (name, _) in enumerate(self.names):
            self.found.add_word(name, order)
        if self.names:
            self.found.make_automaton()

    def replace(self, text: str) -> tuple[str, int]:
        """The new text and the number of replacements."""
        last, count = -1, 0
        while self.names:
            order = min((n for _, n in self.found.iter(text) if n > last), default=None)
            if order is None:
                break
            name, alias = self.names[order]
            count += text.count(name)
            text, last = text.replace(name, alias), order
        return text, count


# The list last used by this worker and its replacer; building one takes longer than scanning a batch.
_latest: list = [None, None]


def _replacer(names: list[tuple[str, str]]) -> NameReplacer:
    if _latest[0] is not names:
        _latest[:] = names, NameReplacer(names)
    return _latest[1]


def name_replacer(names: DataFrame) -> Callable[[Column], Column]:
    """A function over text columns that replaces the names of ``names`` (name, alias): struct(text, n). Null stays null, with 0."""
    size = names.agg(F.sum(F.octet_length("name") + F.octet_length("alias"))).first()[0] or 0
    if size > MAX_NAME_BYTES:
        raise ValueError(f"known names take {size} bytes, more than {MAX_NAME_BYTES}")
    listed = names.sparkSession.sparkContext.broadcast([(r["name"], r["alias"]) for r in names.select("name", "alias").collect()])

    @F.pandas_udf("text string, n long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        replace = _replacer(listed.value).replace
        return pd.DataFrame([(None, 0) if t is None else replace(t) for t in texts], columns=["text", "n"])

    return replaced
