"""Token ids against a reference tokenizer, languages and toxicity on held-out texts, and page texts."""

import base64
import os
import random

import numpy as np
import tiktoken

from procura.llm import byte_bpe, html_text, language_id, toxicity

from .rows import DOCUMENTS, documents, words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference():
    lines = map(bytes.split, open(byte_bpe.vocabulary_path(), "rb"))
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in lines}, special_tokens={})


def test_ids_and_round_trip(spark):
    docs, known, ranks = documents(spark), reference(), byte_bpe.vocabulary_path()
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == docs.count()
    expected = sorted(np.array(known.encode_ordinary(r.text or ""), "<u4").tobytes() for r in docs.collect())
    assert sorted(bytes(r.ids) for r in rows) == expected
    assert sorted(bytes(r.decoded) for r in rows) == sorted((r.text or "").encode() for r in docs.collect())
    assert all(r.n_tokens * 4 == len(r.ids) for r in rows)
    assert sorted(byte_bpe.encode(docs, ranks, decoded=True).collect(), key=repr) == sorted(rows, key=repr)
    assert byte_bpe.encode(spark.createDataFrame([], DOCUMENTS), ranks).count() == 0


def test_random_characters_are_split_alike():
    known, r = reference(), random.Random(3)
    own = byte_bpe.Vocabulary(byte_bpe.read_ranks(byte_bpe.vocabulary_path()))
    letters = " \n\t'strevmldaZ09.,!-é漢😀  \x1c\x85²ⅷ́_"
    from procura.llm import spans
    import pyarrow as pa
    found = ["".join(r.choices(letters, k=r.randint(0, 40))) for _ in range(4000)] + ["a" * 5000, " " * 3000, "'" * 100]
    ids, offsets = own.encode(*spans.column_bytes(pa.array(found)))
    for text, a, b in zip(found, offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == known.encode_ordinary(text), repr(text)


def test_language_of_held_out_texts(spark):
    r = random.Random(1)
    letters = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "漢字仮名交"}
    rows = [(i, " ".join(words(r, r.randint(1, 60), letters[lang])), lang) for i, lang in enumerate(list(letters) * 60)]
    train = spark.createDataFrame(rows[:120], "doc_id long, text string, lang string")
    model = language_id.learn_prototypes(train)
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "12 -- 3", "x")]
    test = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, score string")
    found = {x.doc_id: x for x in language_id.identify(test, *model).collect()}
    assert [(found[i].lang_pred, found[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[120:]]) > 0.9
    nothing = language_id.learn_prototypes(train.limit(0))
    assert {x.lang_pred for x in language_id.identify(test, *nothing).collect()} == {"und"}


def test_toxicity_of_held_out_and_misspelt_texts(spark):
    r = random.Random(2)
    vocabulary = words(r, 300)  # made-up words; "grumblefoul" and "snarkrotten" stand for insults
    rows = []
    for i in range(1200):
        text, toxic = r.choices(vocabulary, k=r.randint(5, 60)), i % 4 == 0
        if toxic:
            for _ in range(3):
                insult = r.choice(["grumblefoul", "snarkrotten"])
                text.insert(r.randrange(len(text)), insult if i < 800 else insult[:4] + "*" * (i % 2) + insult[4:])
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([x[:2] for x in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:800]] + [(None, 1), (3, None), (7000, 1)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    found = {x.id: x.score for x in toxicity.score(docs, model).collect()}
    assert all(0 <= s <= 1 for s in found.values()) and found[5000] == found[5001]
    scores = np.array([found[i] for i in range(800, 1200)])
    truth = np.array([t for _, _, t in rows[800:]], bool)
    assert (scores[truth][:, None] > scores[~truth]).mean() > 0.95
    assert toxicity.score(docs, toxicity.learn(docs, labels.limit(0))).count() == len(rows) + 2


def page(host, n, body, menu="<nav><ul><li>Home<li>News</ul></nav>"):
    return n, f"https://{host}/{n}", f"<html><head><title>T</title><style>p{{}}</style></head><body>{menu}<main>{body}</main><footer>(c)</footer></body></html>"


def test_main_text_without_templates(spark):
    box = "<div><div>Read our   other stories</div></div>"
    rows = [page("a.example", i, f"<h1>Title {i}</h1><p>Body &amp; soul\n of <b>{i}</b>.</p>{box}<script>var x = '<p>no</p>';</script>") for i in range(30)]
    rows += [page("b.example", 100, f"<h1>One</h1>{box}"), (200, None, None), (201, "nonsense", ""), (202, None, "plain text &lt;here&gt;"), rows[3]]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    assert len(found) == len(rows)
    texts = {r.id: r.text for r in found}
    assert all(texts[i] == f"Title {i}\n\nBody & soul of {i}." for i in range(30))
    assert texts[100] == "One\n\nRead our other stories"
    assert (texts[200], texts[201], texts[202]) == ("", "", "plain text <here>")
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_near_copies_keep_their_text(spark):
    story = [f"Part {k} of a story that many pages tell." for k in range(4)]
    whole, parts = f"<div><p>{'</p><p>'.join(story)}</p></div>", "".join(f"<div>{s}</div>" for s in story)
    rows = [page(f"{host}.example", i, f"<article><h1>Title {i}</h1>{body}</article>") for host, body in (("c", whole), ("d", parts)) for i in range(10)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 20 and all(r.text == "\n\n".join([f"Title {r.id}", *story]) for r in found)


def test_deeply_nested_templates_are_deleted(spark):
    outer = "".join(f"<{tag}>{k}" for k in range(40) for tag in ("div", "section"))
    rows = [page("f.example", i, f"<h1>Title {i}</h1>" + outer.replace("<div>", f"<div>{i} ") + "<div>Read our other stories</div>") for i in range(12)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 12 and all(r.text.startswith("Title") and "other stories" not in r.text for r in found)


def test_recurring_notices_outside_containers_are_deleted(spark):
    notes = "<p>Read our other stories</p>", "<span>All prices without tax</span>"
    rows = [page("g.example", i, f"<article>{notes[1]}<h1>Title {i}</h1><h2>Parts</h2><p>This is the long text of page {i}, and no other page has it.</p>"
                 f"<ul><li>Size<li>{i} cm</ul>{notes[0]}</article>") for i in range(12)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in found) == sorted(
        f"Title {i}\n\nParts\n\nThis is the long text of page {i}, and no other page has it.\n\nSize\n\n{i} cm" for i in range(12))


def test_lists_on_a_small_share_of_pages_are_kept(spark):
    rows = [page("e.example", i, f"<h1>Title {i}</h1><p>This is the text of page {i}.</p>" + "<ul><li>Salt<li>Oil</ul>" * (i < 12)) for i in range(60)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 60 and all(r.text.endswith("Salt\n\nOil") == (r.id < 12) for r in found)


def test_vocabulary_path_takes_a_folder():
    assert byte_bpe.vocabulary_path("x", "/f") == os.path.join("/f", "x")
