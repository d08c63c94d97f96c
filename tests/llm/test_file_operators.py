"""Files and pages: exact round trips and extraction from small made-up pages."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import files, html_extract, huffman, token_files, tokens, warc
from shoplens.session import fresh_path

TEXTS = [(3, "One  two\n three, four's"), (1, "naïve – ünïcode <|endoftext|> x"), (2, None), (5, ""), (5, " lead and trail "),
         (4, "word " * 5000)]


def test_token_files_hold_the_ids_of_the_tokenizer(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, tokens int")
    folder = fresh_path(spark, "token-files")
    written = token_files.write_token_files(docs, folder)
    got = [tuple(r) for r in token_files.read_token_files(spark, folder, written).orderBy("start").collect()]
    plain = Tokenizer.from_file(tokens.tokenizer_path())
    ids = {}
    for i, t in TEXTS:
        ids.setdefault(i, []).append(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4"))
    start, want = 0, []
    for i in sorted(ids):
        rows = ids[i] if len(ids[i]) < 2 else sorted(ids[i], key=lambda x: [g[3] for g in got].index(zlib.crc32(x.tobytes())))
        for x in rows:
            want.append((i, start, len(x), zlib.crc32(x.tobytes())))
            start += len(x)
    assert got == want


def test_token_files_read_the_same_in_short_runs(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 7 * 60)) for i in range(80)], "doc_id long, text string")
    folder = fresh_path(spark, "token-files")
    name = token_files.write_token_files(docs, folder).first()["name"]
    content = files.read_file(folder, name)
    whole = list(token_files.read_token_file(content))
    monkeypatch.setattr(token_files, "RUN_TOKENS", 500)
    runs = list(token_files.read_token_file(content))
    assert len(whole) == 1 < len(runs)
    for one, parts in zip(whole[0], zip(*runs)):
        assert (one == np.concatenate(parts)).all()


@pytest.mark.parametrize("limit", [4, 8, 20])
def test_huffman_lengths_are_valid_and_decode(limit):
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 0, 1000])
    lengths = huffman.code_lengths(counts, limit)
    used = lengths[lengths > 0].astype(float)
    assert used.max() <= limit and (2.0 ** -used).sum() <= 1 and ((lengths > 0) == (counts > 0)).all()
    ids = np.repeat(np.arange(len(counts)), counts)
    np.random.default_rng(0).shuffle(ids)
    data, bits = huffman.Encoder(lengths).encode(ids)
    sizes = np.minimum(huffman.SEGMENT, len(ids) - np.arange(len(bits)) * huffman.SEGMENT)
    offsets = np.cumsum(bits.astype(int)) - bits
    assert (huffman.Decoder(lengths).decode(np.frombuffer(data, np.uint8), offsets, sizes) == ids).all()


def test_archives_round_trip_and_damage_shows(spark):
    rows = [(1, "http://a/ b", "<p>é</p>", 0), (2, None, "<p>é</p>", 0), (7, "http://c", "<p>é</p>", 0), (3, "x", None, 0),
            (4, "y", "", 0), (5, "z", "other\r\n\r\nWARC/1.1", 0)]
    folder = fresh_path(spark, "warc")
    written = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), folder)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in warc.read_archives(spark, folder, written).collect()}
    same, empty, other = (warc.digest(x) for x in ("<p>é</p>".encode(), b"", b"other\r\n\r\nWARC/1.1"))
    assert got == {1: (9, same, "revisit", 7), 2: (9, same, "revisit", 7), 7: (9, same, "response", None),
                   3: (0, empty, "revisit", 4), 4: (0, empty, "response", None), 5: (17, other, "response", None)}
    record = warc.page_record(1, "u", b"payload", None, False, "2026-01-01T00:00:00Z")
    assert len(list(warc.read_records(record * 2))) == 2
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(record[:-20]))


def test_articles_follow_what_a_host_agrees_on(spark):
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a>menu</a></nav>'
            '<div class="post-{n}"><h1>Title {n}</h1><p>First&nbsp;&amp;  <b>bold</b>\n text.<br>Next<p>Second {text}</div>'
            '<div class="comments"><p>A reader says much more than the article does, at length.</p></div>'
            '<div class="misc">{misc}</div><footer>&copy;</footer></body></html>')
    rows = [(n, "https://site.example/" + str(n), page.format(n=n, text="words " * 20, misc=""), "old") for n in range(3)]
    rows += [(3, "https://site.example/3", page.format(n=3, text="x", misc="unrelated " * 30), "old"), (4, None, None, None),
             (5, "not an address", "", "old"), (6, "http://other", "plain &lt;text&gt;", "old")]
    got = {r.page_id: r.text for r in html_extract.extract_articles(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got[0] == "Title 0\nFirst & bold text. Next\nSecond " + " ".join(["words"] * 20)
    assert got[3] == "Title 3\nFirst & bold text. Next\nSecond x"
    assert (got[4], got[5], got[6]) == ("", "", "plain <text>")


def test_nested_articles_keep_headline_and_lead(spark):
    page = ('<html><body><div class="top"><a href="/">Site</a></div><article><h1>Title {n}</h1><p>A lead of some length.</p>'
            '<div class="content"><p>{text}</p></div></article><p>&copy; Site</p></body></html>')
    rows = [(n, f"https://site.example/{n}", page.format(n=n, text="Many words. " * 40)) for n in range(3)]
    got = html_extract.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        n: f"Title {n}\nA lead of some length.\n" + ("Many words. " * 40).strip() for n in range(3)}


@pytest.mark.parametrize("html, text", [
    ('<div class="content has-sidebar"><p>The whole story.</div><div class="sidebar">Not this.</div>', "The whole story."),
    ('<div class="entry no-comments"><p>The whole story.</div><div class="site-footer">Not this</div>', "The whole story."),
    ('<article><header class="entry-header"><h1>Title</h1></header><p>The story.</article>', "Title\nThe story."),
    ('<article><h2>Title</h2><div class="content"><p>The story.</div></article>', "Title\nThe story."),
    ('<form id="page"><p>The whole story.</p></form>', "The whole story."),
    ("<html><head><title>t</title><body><p>The whole story.", "The whole story."),
    ("<html><head><title>t</title><p>The whole story.", "The whole story."),
    ('<div><p class="ad">Not this.<p>The story.<p>Its end.</div>', "The story.\nIts end."),
    ('<ul><li class="ad">Not this.<li>One item.<li>Two items.</ul>', "One item.\nTwo items."),
    ('<table><tr><td class="menu">Not this.<td>One cell.<tr><td>Next row.</table>', "One cell.\nNext row."),
    ('<p>The story. <span class="ad">Buy <span>now</span> cheap</span> Its end.</p>', "The story. Its end."),
    ('<article><p>' + "The story is long. " * 9 + '</p><div class="share-price">The share price rose by four percent to 12.40 euros.'
     '</div><div class="share-tools"><a href="/t">Post it</a> <a href="/m">Mail it</a></div></article>',
     ("The story is long. " * 9).strip() + "\nThe share price rose by four percent to 12.40 euros."),
    ('<article><p>' + "The story is long. " * 9 + '</p><div class="reader-comments">A reader says something that is rather long.'
     '</div></article>', ("The story is long. " * 9).strip()),
    ('<ul><li>Outer item.<ul><li class="ad">Not this.</ul>More of it.</ul>', "Outer item.\nMore of it."),
])
def test_names_and_omitted_end_tags_do_not_cut_articles(html, text):
    assert html_extract.article_text(html, None) == text


def test_pipeline_keeps_columns_and_decisions(spark):
    import corpus_pipeline

    base = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.keep(stage(spark, docs, base))
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.packing(spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_text_encoder_gives_the_ids_of_the_tokenizer():
    """Made-up texts of letters, marks, white space and signs in any order, with a special token among them."""
    parts = ["a", "word", "It", "'", "'s", "'re", "é", "ß", "×", "÷", "\u0301", "\u00a0", "\u0085", "\u2009", "\u3000", "漢", "、", "ɿ",
             "ʀ", "1", "٣", ".", ",", "-", "\n", "\n", "\t", "\x1c", "\0", " ", " ", " ", "  ", "<|endoftext|>", "<|", "😀", "क", "ा"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    plain = Tokenizer.from_file(tokens.tokenizer_path())
    expected = [np.array(e.ids, np.uint32).tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
    encoder = tokens.TextEncoder(tokens.tokenizer_path())
    assert list(encoder.encode(texts)) == expected
    assert list(encoder.count([*texts, None])) == [*(len(ids) // 4 for ids in expected), 0]
    assert list(encoder.count(["", None])) == [0, 0]


def test_text_encoder_encodes_a_word_once_whatever_follows_it():
    encoder = tokens.TextEncoder(tokens.tokenizer_path())
    list(encoder.encode([" ".join(f"{word}{sign}" for word in ("go", "été", "on", "up") * 2 for sign in ",.!?;:\n")]))
    assert len(encoder.known) <= 4 * 3 + 7
