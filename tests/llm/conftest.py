"""Documents made up for the tests, with the odd cases every operator must take."""

from __future__ import annotations

import pytest

PROSE = (
    "The river runs through the valley and the people of the town walk along it in the evening. "
    "It is said that on a clear day the hills in the north can be seen from the old bridge. "
)

# Invented texts: nothing, white space only, one to four words, repeats, copies that
# differ in white space or case, symbols, other scripts, lone marks, and a very long text.
TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "one two three",
    "one two three four",
    "a b a b a b a b",
    PROSE * 4,
    PROSE * 4,
    (PROSE * 4).replace(" ", "  "),
    (PROSE * 4).upper(),
    PROSE * 4 + "Some more words stand at the end.",
    "x # y * z | <b> & $5 50%\nx\nx\n\n \nx",
    "Ünïcödé ßtraße 漢字 かな 😀 café\u00a0naïve \u2028 end",
    "Licensed under CC BY-NC 4.0. All rights reserved. GNU General Public License",
    "<|endoftext|> 's 'll don't  double   spaces \r\n tail  ",
    "word" * 3000,
    PROSE * 1500,
    "\u0000\u0001 control",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The texts above; other columns clash with names that operators use themselves."""
    rows = [(k, text, "en" if k % 3 else None, "src", 1, "h", "o", True, 5, 1) for k, text in enumerate(TEXTS)]
    schema = (
        "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string, `order` string, "
        "kept boolean, length int, component_id int"
    )
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
