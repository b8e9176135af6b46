"""The corpus operators on small tables, against plain versions of what they compute.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from veil.llm import decontamination, html_text, ngram_join, packing, secret_scan, substring_dedup, token_files, toxicity, vector_dedup
from veil.llm.words import LETTERS_AND_DIGITS, words_of

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no byte_bpe_50k.json")

DOCS = "doc_id long, text string, row string, n_words long"


def frame(spark, texts):
    """Documents with null, empty and repeated rows, and columns named like the operators' own."""
    rows = [(k, t, "x", -1) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (900, None, None, None), (901, "", "x", 1), (None, texts[0], "x", 2), rows[0]], DOCS)


def sentence(draw, n, vocabulary=400):
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def near_copies(seed=1):
    """Texts of which some share most words, some a long passage, some nothing."""
    draw = random.Random(seed)
    texts = []
    for _ in range(8):
        words = sentence(draw, 120, 5000).split()
        texts.append(" ".join(words))
        for _ in range(draw.randrange(4)):
            copy = list(words)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(sentence(draw, 20, 5000) + "\n" + " ".join(words[10:90]) + "\t" + sentence(draw, 20, 5000))
    return [*texts, "one", "one", "one two three"]


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def least(values):
    return min((v for v in values if v is not None), default=None)


def test_contamination_counts_hit_words(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"
    docs = frame(spark, [f"start {item.upper()}, end", "short Item!", "alpha beta gamma", "an item short", "x " * 500 + item])
    benchmark = spark.createDataFrame([(7, item), (7, item), (12, "short item"), (3, None), (4, "--"), (None, "an item")], "item_id long, text string")
    for block in (1 << 20, 40):  # in one block and in several
        found = decontamination.contamination_digest(decontamination.contamination(docs, benchmark, block_bytes=block))
        got = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in found.collect() if r.doc_id is not None}
        # "an item" has no id: its words are hit, but no item is listed
        assert got == {0: (14, 1, True), 1: (2, 1, True), 2: (0, 0, False), 3: (2, 0, True), 4: (14, 1, False), 900: (0, 0, False), 901: (0, 0, False)}
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert rows_of(kept) == Counter(tuple(r) for r in docs.collect() if r.doc_id in (2, 4, 900, 901))


@needs_tokenizer
def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["two  spaces and\n a line", " lead", "trail ", "don't 12 é x", "<|endoftext|> in text", "long " * 3000]
    docs = frame(spark, texts)
    token_files.write_token_files(docs, f"{scratch}/ids", TOKENIZER, end_id=0)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda x: (x is not None, x))
    place = 0
    for row in rows:
        text = dict(enumerate(texts)).get(row.doc_id, texts[0] if row.doc_id is None else "")
        assert row.tokens == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (place, len(row.tokens))
        place += row.n_tokens


@needs_tokenizer
def test_texts_encoded_in_pieces_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    from veil.llm.tokens import TextEncoder

    draw, tokenizer, encoder = random.Random(21), Tokenizer.from_file(TOKENIZER), TextEncoder(TOKENIZER)
    parts = [" ", " ", " ", "  ", "\n", "\t ", " \u00a0", "\u3000 ", "a", "the", "'s", "12", "é", "\u0120", "화상", "<|endoftext|>", ".", "--", "\x00"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(4000)]
    for _ in range(3):  # nothing depends on earlier calls
        got = [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode([None, *texts])]
        assert got == [[], *[tokenizer.encode(text, add_special_tokens=False).ids for text in texts]]


@needs_tokenizer
def test_a_word_is_encoded_once_whatever_stands_behind_it():
    from veil.llm.tokens import TextEncoder

    encoder, handed = TextEncoder(TOKENIZER), []
    encode = encoder._model_ids
    encoder._model_ids = lambda pieces: handed.extend(pieces.to_pylist()) or encode(pieces)
    texts = [f"one harbour{sign} harbour{other}" for sign in ".,;:!?" for other in ".,;:!?"]
    assert len(list(encoder.encode(texts))) == 36
    assert sorted(handed) == sorted(["one", " harbour", *".,;:!?"])


@needs_tokenizer
def test_the_encoder_keeps_no_memory_of_texts():
    from veil.llm.tokens import TextEncoder

    encoder, draw = TextEncoder(TOKENIZER), random.Random(6)
    texts = [" ".join("".join(draw.choices("abcdefghij", k=12)) for _ in range(100)) for _ in range(300)]
    list(encoder.encode(texts[:1]))
    tracemalloc.start()
    try:
        for _ in range(2):
            assert sum(map(len, encoder.encode(texts)))
        assert tracemalloc.get_traced_memory()[0] < 500_000
    finally:
        tracemalloc.stop()


def test_best_fit_takes_the_tightest_open_sequence():
    draw = np.random.default_rng(2)
    lengths = np.sort(draw.integers(1, 101, 3000))[::-1]
    sequence, offset = packing.best_fit(lengths, 100)
    room: list[int] = []
    for length, got, at in zip(lengths, sequence, offset, strict=True):
        fits = [r for r in room if r >= length]
        if fits:
            assert room[got] == min(fits)
        else:
            assert got == len(room)
            room.append(100)
        assert at == 100 - room[got]
        room[got] -= length


@needs_tokenizer
def test_pieces_cover_documents_and_fill_sequences(spark):
    docs = frame(spark, ["word " * n for n in (1, 50, 3000)] + [sentence(random.Random(4), 90) for _ in range(30)])
    packed = packing.pack(packing.token_pieces(docs, TOKENIZER, capacity=128), capacity=128, group_pieces=40).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 128
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]]
    pieces = packed[packed.doc_id == 2].sort_values("piece")
    assert pieces.start.tolist() == [0, *np.cumsum(pieces.length)[:-1]]
    assert set(pieces.length[1:]) == {128}
    assert packed[packed.doc_id == 900].ids_crc32.tolist() == [zlib.crc32((2).to_bytes(4, "little"))]


@pytest.mark.parametrize("block", [2, 2000])
def test_near_duplicates_equal_all_pairs(spark, block):
    docs = frame(spark, near_copies())
    rows = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    grams = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                group = [group[i] if g == group[j] else g for g in group]
    want = Counter((rows[i][0], least(rows[j][0] for j in range(len(rows)) if group[j] == group[i]), links[i]) for i in range(len(rows)))
    found = ngram_join.near_duplicates(docs, block_texts=block)
    assert rows_of(found.select("doc_id", "class_id", "n_links")) == want
    kept = ngram_join.one_of_each_class(docs, block_texts=block)
    assert kept.schema == docs.schema
    assert Counter(r.doc_id for r in kept.collect()) == Counter({c for _, c, _ in want if c is not None})


def test_repeated_passages_equal_all_windows(spark):
    docs = frame(spark, near_copies(3))
    rows = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    first: dict = {}
    for doc_id, words in rows:
        for k in range(len(words) - 49):
            if doc_id is not None:
                key = tuple(words[k : k + 50])
                first[key] = min(first.get(key, doc_id), doc_id)
    want = Counter()
    for doc_id, words in rows:
        gone = {k + i for k in range(len(words) - 49) if doc_id is not None and first[tuple(words[k : k + 50])] < doc_id for i in range(50)}
        want[doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert rows_of(substring_dedup.without_repeated_passages(docs)) == want
    differences = {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER}
    assert differences == set(range(substring_dedup.PERIOD))


@pytest.mark.parametrize("block", [3, 4000])
def test_linked_vectors_equal_all_pairs(spark, block):
    draw = np.random.default_rng(6)
    centres = draw.standard_normal((6, 16))
    vectors = [(centres[k % 6] + draw.standard_normal(16) * 0.07 * (k % 4)).tolist() for k in range(60)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[0], [2 * x for x in vectors[1]], [1.0, 2.0]]
    rows = [*enumerate([*vectors, *odd]), (None, vectors[2]), (5, vectors[5])]
    found = vector_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_vectors=block)
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and None not in a and None not in b and len(a) == len(b) and np.dot(a, b) >= 0.95 * np.linalg.norm(a) * np.linalg.norm(b) > 0:
                links[i], links[j] = links[i] + 1, links[j] + 1
                group = [group[i] if g == group[j] else g for g in group]
    want = Counter()
    for i, (vec_id, _) in enumerate(rows):
        component = least(rows[j][0] for j in range(len(rows)) if group[j] == group[i])
        want[vec_id, links[i], component, vec_id == component] += 1
    assert rows_of(found) == want


def test_buckets_of_a_task_share_their_rotations(monkeypatch):
    made, rotation = Counter(), vector_dedup._rotation
    monkeypatch.setattr(vector_dedup, "_rotation", lambda size, seed: made.update([(size, seed)]) or rotation(size, seed))
    vectors = np.random.default_rng(2).standard_normal((30, 16))
    vectors[15:] = vectors[:15] + 1e-3
    buckets, tables = vector_dedup._buckets(vectors, 4, 3), 3
    made.clear()
    compare, links = vector_dedup._compare(0.95, 4, tables), Counter()
    for number in range(tables):
        found = compare(
            tuple(map(pa.scalar, (-1, 0, 0))),
            pa.table({
                "key": [b"%02d" % k for k in range(30)],
                "raw": [x.tobytes() for x in vectors],
                "copies": [1] * 30,
                "bucket": buckets[:, number],
                "block": [0] * 30,
            }),
        )
        links.update(dict(zip(found["key"].to_pylist(), found["links"].to_pylist())))
    # each vector has one near copy, which counts in the first table where they share a bucket
    assert links == {b"%02d" % k: int((buckets[k] == buckets[(k + 15) % 30]).any()) for k in range(30)}
    assert made and set(made.values()) == {1}


STRICT = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def test_toxicity_tells_unseen_documents_apart(spark):
    draw = random.Random(10)
    texts, labels = [], []
    for k in range(240):
        words = sentence(draw, 60).split()
        if k % 3 == 0:
            words[draw.randrange(60)] = f"nastystem{draw.randrange(1000)}"
        texts.append(" ".join(words))
        labels.append((k, int(k % 3 == 0)))
    docs = frame(spark, texts)
    network = toxicity.train_on(docs, spark.createDataFrame([x for x in labels if x[0] < 180], "doc_id long, toxic int"))
    scored = toxicity.toxicity(docs, network).where("doc_id between 180 and 239").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in scored]) >= 0.9
    empty = toxicity.toxicity(docs, network).where("doc_id >= 900").collect()
    assert [r.score for r in empty] == [0, 0]


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FIRST_COURSE", 1000)
    monkeypatch.setattr(toxicity, "SECOND_COURSE", 1000)
    monkeypatch.setattr(toxicity, "SHARE_DOCUMENTS", 2000)
    # each word with a number stands in three documents of one label
    texts = [f"{'nasty' if k % 2 else 'kind'} word{k % 2}x{k // 6} here" for k in range(5400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    network = toxicity.train_on(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic"))
    assert len(network.known) == 1800 + 3
    scored = toxicity.toxicity(docs, network)
    assert scored.where("(score >= 0.5) = (doc_id % 2 = 1)").count() == 5400


def test_toxic_texts_are_dropped_whichever_documents_have_labels(spark, scratch):
    # toxic documents all lie in the fifth that scoring on held-out labels leaves out
    ids = [k for k in range(900) if zlib.crc32(str(k).encode()) % 5 == 0]
    rows = [(k, f"{'nasty' if k in ids else 'kind'} word{k % 7} here") for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.selectExpr("doc_id", "cast(text like 'nasty%' as int) toxic").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(scratch))
    assert {r.doc_id for r in kept.collect()} == set(range(900)) - set(ids)


def test_toxicity_trains_on_every_word():
    text = " ".join(f"word{k}" for k in range(1000))
    (block,) = toxicity.Block.read([pa.RecordBatch.from_pydict({"text": [text], "label": [1.0]})])
    trainer = toxicity.Trainer(toxicity.Network.fresh(block.words.word), 0.01)
    trainer.fit(block, block.covering(4), 4)
    assert (trainer.changes["words"][:-1] > 0).all()


def test_word_vectors_of_many_words_take_little_memory():
    draw = random.Random(8)
    text = " ".join("".join(draw.choices("abcdefghij", k=12)) for _ in range(40_000)).encode()
    words = words_of(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]), LETTERS_AND_DIGITS)
    vocabulary, _ = toxicity.Vocabulary.of(words)
    network = toxicity.Network.fresh(vocabulary.word[:100])
    network.values["runs"][:] = np.random.default_rng(4).standard_normal(network.values["runs"].shape)
    tracemalloc.start()
    try:
        vectors = network.inputs(vocabulary)
        assert tracemalloc.get_traced_memory()[1] < 6 * vectors.nbytes
    finally:
        tracemalloc.stop()
    for k in (0, 4095, 4096, len(vectors) - 1):
        assert np.array_equal(vectors[k], network.inputs(vocabulary.some(np.array([k])))[0])


def test_few_texts_without_a_label_meet_the_labels(spark):
    texts = spark.range(20_000).selectExpr("id", "concat('text ', id) text")
    marked = spark.createDataFrame([(k, 1.0) for k in range(0, 20_000, 100)], "id int, label double")
    near = toxicity._maybe_labelled(texts, marked.selectExpr("cast(id as long) id", "label"))
    assert 200 <= near.count() < 250
    found = toxicity._labelled(texts, marked, 3)
    assert {(r.id, r.text, r.label) for r in found.collect()} == {(k, f"text {k}", 1.0) for k in range(0, 20_000, 100)}


def test_hosts_agree_on_the_main_container(spark):
    body = "".join(f"<p>Sentence {k} &amp; more<br>text" for k in range(9))
    page = '<body><header>Top</header><nav><li>Menu</nav><div class="story-{k}"><h1>Title</h1>{body}<div class="comments">No!</div></div><div class="links"><p>{rest}</p></div><script>x("</p>")</script>'
    rows = [(k, "https://a.example/x", page.format(k=k, body=body, rest="Other")) for k in range(5)]
    rows += [(5, "https://a.example/y", page.format(k=5, body="<p>Short", rest="A long list of other pages " * 9)), (6, None, None), (7, "https://b.example", "")]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "\n\n".join(["Title", *(f"Sentence {k} & more text" for k in range(9))])
    assert found[5] == "Title\n\nShort"
    assert found[6] == found[7] == ""


def test_headings_and_leads_beside_the_largest_container_are_kept(spark):
    body = "<p>A sentence of the story.</p>" * 9
    article = f'<body><article><h1>Title</h1><p>Lead</p><div class="body">{body}</div></article><div><p>Elsewhere</p></div>'
    loose = f'<body><h1>Title</h1><p>Lead</p><div class="body">{body}</div><div class="links"><p>Elsewhere</p></div>'
    for page in (article, loose):
        blocks = html_text.page_blocks(page)
        assert html_text.text_in(blocks, html_text.best_container(blocks)[0]).split("\n\n") == ["Title", "Lead", *["A sentence of the story."] * 9]


def test_a_long_page_has_one_vote(spark):
    short = '<body><div class="text"><p>A short story</p></div><div class="data"><p>1</p></div>'
    long = f'<body><div class="text"><p>Figures</p></div><div class="data"><p>{"12 " * 5000}</p></div>'
    rows = [(k, "https://a.example/x", long if k == 0 else short) for k in range(4)]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in (1, 2, 3)] == ["A short story"] * 3


def test_words_in_ids_of_sections_and_headings_do_not_exclude_them():
    page = """<body><article><h2 id="share-prices">Prices</h2><p>They rose.</p>
        <section id="related-work"><h2>Related work</h2><p>Others <a href="x">measured</a> it before.</p></section>
        <section id="related-posts"><p><a href="y">Ten more stories</a></p></section>
        <section id="comments" class="comments-area"><p>First!</p></section><section class="social"><p>Follow us</p></section>
        <div id="cookie-notice"><p>We use cookies</p></div><p>The end.</p></article>"""
    assert [text for _, text in html_text.page_blocks(page)] == ["Prices", "They rose.", "Related work", "Others measured it before.", "The end."]


STORY = "<p>A story of some length.</p><p>It ends.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content has-sidebar"><article>{STORY}</article></div>',
        f'<div class="elementor-widget-container">{STORY}</div>',
        f'<main><div class="layout layout-no-sidebar">{STORY}</div></main>',
        f'<article><div class="social-policy">{STORY}</div></article>',
        # wrappers whose whole name is a mark, around everything
        f'<div class="content-sidebar-wrap"><main>{STORY}<div class="comments"><article>First!</article></div></main><div class="sidebar">Other</div></div>',
        f'<div class="widget">{STORY}</div><div class="menu"><p>Menu</div>',
        # answers can be longer than the article, and be articles too
        f'<article>{STORY}</article><div id="comments" class="comments-area"><article>{"I think so. " * 40}</article></div>',
        f'<div class="text">{STORY}</div><div class="comment-list"><article>{"I think so. " * 40}</article></div>',
        f'<div class="text">{STORY}</div><div class="top_links-menu"><a href="x">More</a></div><div class="my-social"><a href="x">Follow</a> us</div>',
    ],
)
def test_names_that_hold_a_marking_word_do_not_exclude_the_story(page):
    blocks = html_text.page_blocks(f"<body>{page}")
    assert html_text.text_in(blocks, html_text.best_container(blocks)[0]) == "A story of some length.\n\nIt ends."


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<span>", ""])
def test_a_head_without_end_tag_ends_at_the_body(start):
    page = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{start}Story"
    assert [text for _, text in html_text.page_blocks(page)] == ["Story"]


def test_secrets_are_found_and_replaced(spark):
    draw = random.Random(11)
    secret = ["".join(draw.choice("0123456789abcdef") for _ in range(32)) for _ in range(60)]
    texts = [f'é {sentence(draw, 5)} token = "{s}" end' for s in secret] + [f"{sentence(draw, 5)} order {draw.randint(10**17, 10**18)} end" for _ in range(60)]
    docs = frame(spark, texts)
    forest = secret_scan.train_on(docs)
    found = {r.doc_id: r.secrets for r in secret_scan.secrets(docs, forest).collect() if r.doc_id is not None}
    for k, text in enumerate(texts):
        assert [(s.start, s.length) for s in found[k]] == ([(text.index(secret[k]), 32)] if k < 60 else [])
    assert found[900] == found[901] == []
    masked = secret_scan.without_secrets(docs, forest)
    assert masked.columns == docs.columns
    want = {k: t.replace(secret[k], "[secret]") if k < 60 else t for k, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in masked.collect() if r.doc_id in want} == want


def test_long_secrets_are_masked_whole(spark):
    draw = random.Random(12)
    # made-up keys and order numbers
    made = ["".join(draw.choice("ABCDEFabcdef0123456789+/") for _ in range(40)) for _ in range(60)]
    texts = [f'token = "{s}" end' for s in made] + [f"order {draw.randint(10**17, 10**18)} end" for _ in range(60)]
    forest = secret_scan.train_on(frame(spark, texts))
    key = "".join(draw.choice("ABCDEFGHabcdefgh0123456789+/") for _ in range(3000))
    masked = secret_scan.without_secrets(spark.createDataFrame([(1, f'private_key = "{key}==" end')], "doc_id long, text string"), forest)
    assert masked.first().text == 'private_key = "[secret]" end'


def test_short_dotted_and_address_secrets_are_masked(spark):
    draw = random.Random(13)
    # made-up keys, passwords and order numbers
    made = ["".join(draw.choice("abcdef0123456789") for _ in range(40)) for _ in range(60)]
    texts = [f"token = {s} end" for s in made] + [f"order {draw.randint(10**17, 10**18)} end" for _ in range(60)]
    forest = secret_scan.train_on(frame(spark, texts))
    web_token = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTY3ODkwIn0.dozjgNryP4J3jVmNHl0w5N_XgL0n3I9PlFUP0THsR8U"
    wanted = [
        ('password = "Tr0ub4dor&3" end', 'password = "[secret]" end'),
        ("DB_PASSWORD=hunter, user=me", "DB_PASSWORD=[secret], user=me"),
        ("Password: Tr0ub4dor&3! Then", "Password: [secret] Then"),
        ('{"pwd":"correct horse, battery","n":1}', '{"pwd":"[secret]","n":1}'),
        ("MY_SERVICE_2_API_PASSWORD=x7!kQ", "MY_SERVICE_2_API_PASSWORD=[secret]"),
        (f"Authorization: Bearer {web_token}.", "Authorization: Bearer [secret]."),
        (f"see https://a.example/{web_token} end", "see https://a.[secret] end"),
        ("postgres://admin:s3cr3t@db.example/x", "postgres://admin:[secret]@db.example/x"),
        ("redis://:pass@db.example", "redis://:[secret]@db.example"),
        *[(t, t) for t in ("The secret: nobody knows it.", "token = get_token(user)", "password = ${DB_PASSWORD}", "at https://a.example:8080/@me", "max token: 512", "auth: none")],
    ]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(wanted)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.without_secrets(docs, forest).collect()}
    assert [masked[k] for k in range(len(wanted))] == [w for _, w in wanted]


def test_rare_secrets_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TRAINING_FINDINGS", 20)
    draw = random.Random(14)
    # made-up keys among many order numbers
    keys = [("".join(draw.choice("abcdef0123456789") for _ in range(40)), 'token = "', '" end', 1.0) for _ in range(3)]
    orders = [(str(draw.randint(10**17, 10**18)), "order ", " end", 0.0) for _ in range(2000)]
    forest = secret_scan.train(spark.createDataFrame(keys + orders, "secret string, before string, after string, label double"))
    assert forest.trees
