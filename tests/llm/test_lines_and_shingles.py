import random
import re
from collections import Counter

from clickweave.llm.decontamination import find_contamination, remove_contaminated
from clickweave.llm.line_frequency import apply_quality_rules
from clickweave.llm.line_spread import remove_shared_lines

DOCS = "doc_id bigint, text string, source string, line string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def naive_measures(text):
    words = WORD.findall(text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if many[g] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_text_measures_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t\n", "a b", "a b c", "a b c a b c", "a a a a", "é|ü  <x>\x0b\x0cy\r\nz\n\nz\n z\n", "  x y",
             "w " * 70_000]
    texts += [" ".join(rng.choice("abcdef") + rng.choice(["", "\n", "#"]) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    rows = [(i, t, f"s{i % 3}", "x") for i, t in enumerate(texts)] + [(3, "a b", "s0", "x")]
    got = apply_quality_rules(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = naive_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert apply_quality_rules(spark.createDataFrame([], DOCS)).count() == 0


def test_furniture_depletes_documents_of_its_host_only(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    menu = own("menu", 60)
    rows = [(i, f"{menu}\n{own(i, 5)}", "a", "") for i in range(30)]        # little but the menu
    rows += [(100 + i, f"{menu.upper()} \n{own(100 + i, 90)}", "a", "") for i in range(5)]  # mostly own text
    rows += [(200 + i, f"{menu}\n{own(200 + i, 5)}", "b", "") for i in range(10)]   # rare on this host
    rows += [(300 + i, own("copy", 80), None, "") for i in range(40)]        # one text, crawled often
    rows += [(None, f"\n{menu}\n\n{own(400, 90)}\n", "a", "")] * 2 + [(401, None, None, "")]
    found = apply_quality_rules(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.kept for r in found} == {i: i is None or 100 <= i < 401 for i, *_ in rows}
    without = lambda text: "\n".join(x for x in text.split("\n") if x.strip().lower() != menu)
    assert {r.doc_id: r.clean_text for r in found} == {i: without(t) if t and s == "a" else t for i, t, s, _ in rows}


def test_copies_do_not_raise_the_limit_of_their_host(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    menu = own("menu", 60)
    rows = [(i, f"{menu}\n{own(i, 5)}", "a", "") for i in range(30)]
    rows += [(100 + i, own("copy", 80), "a", "") for i in range(4000)]  # 1 % of all rows is more than 30
    got = apply_quality_rules(spark.createDataFrame(rows, DOCS))
    assert got.where("doc_id < 100 and kept").count() == 0
    assert got.where("doc_id >= 100 and kept").count() == 4000


def test_lines_on_many_sites_go_from_all_but_the_first_document(spark):
    rows = []
    for i in range(40):
        lines = [f"own line {i}", "Accept  all cookies", "", f"pair {i // 2}", "nine sites" if i % 20 < 9 else "ten sites" if i % 20 < 19 else "-",
                 "accept all COOKIES "]
        rows.append((i, "\n".join(lines), f"site{i % 20}", "extra"))
    rows += [(50, None, "site1", None), (51, "", None, None), (None, "accept all cookies\nkeep", "site2", None),
             (3, rows[3][1], "site3", "extra"), (60, "x\n" * 20_000 + "ten sites", "site3", None)]
    got = remove_shared_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    texts = {r.row.doc_id: r for r in got}
    sites = {}
    for i, t, s, _ in rows:
        for x in (t or "").split("\n"):
            if x.strip() and s:
                sites.setdefault(" ".join(x.lower().split()), set()).add(s)
    first = {}
    for i, t, s, _ in rows:
        for x in (t or "").split("\n"):
            k = " ".join(x.lower().split())
            if i is not None:
                first[k] = min(first.get(k, i), i)
    for i, t, s, extra in rows:
        r = texts[i]
        assert r.row.text == t and r.row.line == extra
        if t is None:
            assert r.clean_text is None and r.n_lines == 0
            continue
        keep = [x for x in t.split("\n") if (k := " ".join(x.lower().split())) == "" or len(sites[k]) < 10 or first[k] == i]
        assert r.clean_text == "\n".join(keep)
        assert (r.n_lines, r.n_removed) == (len(t.split("\n")), len(t.split("\n")) - len(keep))
    assert "ten sites" in texts[9].clean_text and "ten sites" not in texts[10].clean_text
    assert "nine sites" in texts[5].clean_text
    assert remove_shared_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_contamination_equals_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdéß") for _ in range(3))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(rng.choice([5, 6, 9, 20, 45, 120]))) for i in range(40)] + [(100, None), (101, ""), (102, "too short"), (3, text(30))]
    items.append(items[0])
    docs = [(i, text(rng.randint(0, 300))) for i in range(60)]
    for k in range(120):
        body, item = text(rng.choice([10, 200, 4000 if k % 40 == 0 else 100])).split(), rng.choice(items[:40])[1].split()
        for _ in range(rng.choice([0, 0, 1, 3])):
            item[rng.randrange(len(item))] = "changed"
        at = rng.randrange(len(body))
        body[at:at] = [", ".join(item).upper()]
        docs.append((1000 + k, " ".join(body)))
    docs += [(None, "x " + items[1][1]), (1, None), docs[70], (7, items[2][1])]

    def grams(t):
        w = [x for x in re.split(r"[\W_]+", (t or "").lower()) if x]
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    known = [(i, grams(t)) for i, t in dict.fromkeys(items)]
    want = set()
    for d, t in dict.fromkeys(docs):
        g = grams(t)
        want |= {(d, i, round(len(g & s) / len(s), 6)) for i, s in known if s and len(g & s) >= 0.8 * len(s)}
    frame = spark.createDataFrame([(d, t, "s", "l") for d, t in docs], DOCS)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = find_contamination(frame, bench).collect()
    assert len(got) == len(want)
    assert {(r.doc_id, r.item_id, round(r.containment, 6)) for r in got} == want
    dirty = {d for d, _, _ in want}
    left = remove_contaminated(frame, bench)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} >= {d for d, _ in docs} - dirty
    assert left.where("doc_id >= 1000").count() == sum(d is not None and d >= 1000 and d not in dirty for d, _ in docs)
    assert find_contamination(frame.limit(0), bench).count() == 0
    assert remove_contaminated(frame, bench.limit(0)).count() == len(docs)


def test_short_and_unspaced_items_are_found(spark):
    items = [(1, "Blue whale"), (2, "水在一个大气压下的沸点是多少度"), (3, "น้ำเดือดที่กี่องศา"), (4, "osmium"), (5, " ?! "), (6, "one two three four five six")]
    docs = [(1, "The blue, whale sings"), (2, "whale blue"), (3, "问题：水在一个大气压下的沸点是多少度？答案"), (4, "水的沸点"),
            (5, "ถามว่าน้ำเดือดที่กี่องศาครับ"), (6, "Osmium"), (7, "so one two three four five six"), (8, None), (9, "one two")]
    frame = spark.createDataFrame([(d, t, "s", "l") for d, t in docs], DOCS)
    got = find_contamination(frame, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got) == [(1, 1, 1), (3, 2, 1), (5, 3, 1), (6, 4, 1), (7, 6, 1)]
