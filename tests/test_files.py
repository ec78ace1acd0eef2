"""Jobs on text and CSV files, over made-up lines."""

import pathlib
import tempfile

from clickweave.plans import files


def _folder(**named):
    folder = pathlib.Path(tempfile.mkdtemp(prefix="files-", dir="/tmp"))
    for name, text in named.items():
        (folder / f"{name}.txt").write_text(text, encoding="utf-8")
    return str(folder)


def test_words_of_text_files(spark):
    got = files.text_word_count(spark, _folder(a="hello world\nhello  you \n\n", b="Hello world"))
    assert {r.word: r.cnt for r in got.collect()} == {"hello": 2, "Hello": 1, "world": 2, "you": 1, "": 2}


def test_clicks_of_a_user_in_csv_files(spark):
    folder = _folder(a='ann,/home,1\nann,"/a,""b""", 2\nann,/late\n\nbob,/home,3\n', b="ann,/x,4,5\nann,/y,soon\n ann,/z,6\nann,,7\n")
    rejects = tempfile.mkdtemp(prefix="rejects-", dir="/tmp") + "/lines"
    got = files.csv_user_clicks(spark, folder, "ann", rejects)
    assert sorted((r.user_name, r.url or "") for r in got.collect()) == [("ann", ""), ("ann", '/a,"b"'), ("ann", "/home")]
    assert sorted(r.value for r in spark.read.text(rejects).collect()) == ["ann,/late", "ann,/x,4,5", "ann,/y,soon"]
