"""Operators that judge or change single texts."""

import math
import os
import random
import re
import time
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import html_text, pieces, quality, secrets, toxicity


def test_secrets_and_their_parts(documents, odd, none):
    # All credentials here are made up for the test.
    key, opaque = "AKIA" + "Q7" * 8, "aB3/" * 10
    text = f"id {key} and {opaque} at https://store.example.com/x password: hunter22 pwd token=abc"
    kinds = [k for _, _, k in secrets.find_secrets(text)]
    assert kinds == ["access", "opaque", "endpoint", "assign"]
    assert secrets.find_secrets(f"only {opaque} at https://store.example.com/x") == []
    assert [k for _, _, k in secrets.find_secrets(f"{key} {'word ' * 100}{opaque}")] == ["access"]
    assert secrets.find_secrets("toKen: abcdefgh secret: token: abcdefg") == []
    for df in (documents[0], odd):
        for r in secrets.scan_secrets(df, ["text"]).collect():
            runs = [m.span() for m in re.finditer("[0-9a-f]+", r.doc.text or "") if len(m[0]) >= 24]
            assert [(s.start, s.end) for s in r.secrets if s.kind == "hex"] == runs
    assert secrets.scan_secrets(none, ["doc_id"]).count() == 0


def test_quality_measures(documents, odd, none):
    df, _ = documents
    junk = df.filter("text rlike '[*]{3} .*[*]{3}'").select("doc_id")
    judged = quality.judge_quality(df, df.select("doc_id").join(junk, "doc_id", "left_anti"), ["doc_id", "text"])
    dropped = {r.doc.doc_id for r in judged.filter("not kept and not base_failed").collect()}
    assert len(dropped & {r.doc_id for r in junk.collect()}) > 0.8 * len(dropped) > 0
    for r in [*judged.collect(), *quality.judge_quality(odd, none, ["text"]).collect()]:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + k for i, x in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[x] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        lines = [x for x in (r.doc.text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", r.doc.text or "")), len(lines) - len(set(lines)))
        failed = len(words) < 50 or 2 * len(inside) > len(words)
        assert (r.base_failed, r.kept) == (failed, not failed and r.score >= quality.LEAST_SCORE)
    assert quality.judge_quality(none, none, ["doc_id"]).count() == 0


def test_scores_are_mean_log_ratios(documents):
    """Counted anew with plain Python, words and pairs as they are written."""
    df, rows = documents
    grams = {r.doc_id: (w := (r.text or "").encode().split()) + list(zip(w, w[1:], strict=False)) for r in rows}
    trusted = df.filter("doc_id % 3 = 0").select("doc_id")
    corpus = Counter(g for found in grams.values() for g in found)
    good = Counter(g for i, found in grams.items() if i % 3 == 0 for g in found)
    least = quality.LEAST_SHARE * corpus.total()
    own = {g for g, n in corpus.items() if n >= least}
    level = math.log((corpus.total() + len(own)) / (good.total() + len(own)))
    rest = {}
    for kind in (bytes, tuple):
        counts = [sum(n for g, n in c.items() if type(g) is kind and g not in own) for c in (good, corpus)]
        rest[kind] = math.log((counts[0] + 1) / (counts[1] + 1)) + level
    apart = []
    for r in quality.judge_quality(df, trusted, ["doc_id"]).collect():
        ratios = [math.log((good[g] + 1) / (corpus[g] + 1)) + level if g in own else rest[type(g)] for g in grams[r.doc.doc_id]]
        apart.append(abs(r.score - sum(ratios) / max(1, len(ratios))))
    # A few n-grams share their hash with another one.
    assert sum(a < 1e-3 for a in apart) > 0.9 * len(apart) and max(apart) < 0.05


def test_share_of_bad_texts_dropped_does_not_fall_with_size(spark, data_root):
    shares = []
    for size in ("sf0.01", "sf0.1"):
        folder = os.path.join(data_root, size)
        bad = spark.read.parquet(os.path.join(folder, "labels.parquet")).filter("quality = 0").select("doc_id")
        scores = quality.quality_of_documents(spark, folder).join(bad, "doc_id")
        shares.append(scores.agg(F.avg((F.col("score") < quality.LEAST_SCORE).cast("int"))).first()[0])
    assert shares[1] > shares[0] - 0.03


def test_toxicity_chain_on_unseen_texts(spark, none):
    """Made-up texts: 'vile' marks the toxic ones."""
    words = F.concat_ws(" ", *[F.concat(F.lit("w"), F.pmod(F.xxhash64("id", F.lit(i)), F.lit(300))) for i in range(30)])
    rows = spark.range(900).select(
        F.col("id").alias("doc_id"),
        F.concat(words, F.when(F.col("id") % 5 == 0, " vile ###").otherwise("")).alias("text"),
        (F.col("id") % 5 == 0).cast("int").alias("toxic"),
        (F.col("id") % 2).alias("quality"),
    )
    # Fitted models must also work in a session that has observed metrics.
    seen = Observation("seen")
    rows.observe(seen, F.count(F.lit(1)).alias("n")).count()
    assert seen.get["n"] == 900
    chain = toxicity.fit_on_labels(rows.filter("doc_id < 600"), rows.select("doc_id", "toxic", "quality"))
    unseen = chain.score(rows.filter("doc_id >= 600"), ["doc_id"]).collect()
    assert all((r.probability.toxic > 0.5) == (r.doc.doc_id % 5 == 0) for r in unseen)
    assert chain.score(none, ["doc_id"]).count() == 0
    assert toxicity.fit_on_labels(none, rows.limit(0)).score(rows, ["doc_id"]).filter("probability.toxic > 0").count() == 0


def test_ids_equal_those_of_the_format_and_restore_the_text(documents, odd, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.read_model(path)
    for df in (documents[0], odd):
        encoded = pieces.encode(df, model, ["text"])
        for r in encoded.collect():
            assert r.ids == (None if r.doc.text is None else library.encode(r.doc.text))
            assert r.restored in (None, "▁" not in (r.doc.text or ""))
        decoded = pieces.decode(encoded.select("doc.text", "ids"), model, ["text"]).collect()
        assert all(r.text == (r.doc.text and r.doc.text.replace("▁", " ")) for r in decoded)
    assert pieces.encode(none, model, ["doc_id"]).count() == 0


def test_long_words_are_encoded_in_parts(documents):
    content = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    chance = random.Random(5)
    parts = ["the", "ing", "er", "=", "==", "-", "aa", "日", "本", "é", "\U0001f600", "Z9", "_"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(60, 500))) for _ in range(300)]
    texts += ["".join(chance.choices("のはをにがとでした日語大学東京会社年月人", k=20_000)), "=" * 600, "-" * 193 + "é" * 400]
    encoder = pieces.Encoder(pieces.Vocabulary(content))
    ids, offsets = encoder.encode(texts)
    want = sentencepiece.SentencePieceProcessor(model_proto=content).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == want


def test_parts_of_a_credential_meet_in_records_and_nearby():
    # All credentials here are made up for the test.
    digest, note = "0123456789abcdef" * 2, "note: nothing to see here\n"

    def kinds(text):
        return [k for _, _, k in secrets.find_secrets(text)]

    assert kinds(f"login: robin at https://store.example.com key {digest}") == ["account", "endpoint", "hex"]
    assert kinds(f"login: robin\n{note * 20}{digest}") == ["account", "hex"]
    assert kinds(f"login: robin\n\n{note * 20}{digest}") == ["hex"]
    assert kinds("login: robin\n" * 3) == []


def test_base_findings_equal_a_plain_scan(documents, odd):
    word = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I)
    for df in (documents[0], odd):
        for r in secrets.scan_secrets(df, ["text"]).collect():
            text = r.doc.text or ""
            want = [(*m.span(), "assign") for m in word.finditer(text) if len(m[1]) >= 6]
            want += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
            assert sorted(want) == sorted(tuple(s) for s in r.secrets if s.kind in ("assign", "access"))


PAGE = (
    "<html><head><title>t</title></head><body><div class='menu'><a href='/'>Home</a></div><div id=c{n}>"
    "<h1>Head {n}</h1><p>First &amp; long text of page {n}.<br>More &lt;b&gt;<p>Second one{n}</div>"
    "<div class='comments'><p>me too</div><form>Mail</form><footer>End</footer><script>x='<p>no</p>'</script></body>"
)


def test_article_of_pages_without_semantic_markup(spark):
    rows = [(i, f"https://a.example.com/{i}", PAGE.format(n=i)) for i in range(6)]
    rows += [(6, None, None), (7, "x", ""), (8, "https://b.example.com", "<article>only < one</article>"), (8, None, "plain <b")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"])
    texts = Counter((r.doc.page_id, r.text) for r in found.collect())
    want = [(i, f"Head {i}\n\nFirst & long text of page {i}. More <b>\n\nSecond one{i}") for i in range(6)]
    assert texts == Counter([*want, (6, ""), (7, ""), (8, "only < one"), (8, "plain")])


def article_texts(spark, bodies):
    """Texts found on made-up pages of one host with these bodies."""
    rows = [(i, f"https://c.example.com/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"])
    return [r.text for r in found.orderBy("doc.page_id").collect()]


@pytest.mark.parametrize("element", ["ul", "table", "section", "div"])
def test_containers_on_some_pages_are_content_of_the_article(spark, element):
    inner = [f"<{element}><p>Inner text {i}</{element}>" if i % 2 else "" for i in range(6)]
    texts = article_texts(spark, [f"<article><h1>Head {i}</h1><p>Start {i}</p>{x}<p>End {i}</article>" for i, x in enumerate(inner)])
    assert texts == [f"Head {i}\n\nStart {i}\n\n" + (f"Inner text {i}\n\n" if i % 2 else "") + f"End {i}" for i in range(6)]


@pytest.mark.parametrize("element", ["article", "div"])
def test_headline_and_lead_outside_the_body_stay(spark, element):
    page = (
        "<div class=top>Our made-up paper</div><div class=links><a href=/>Home</a></div><{e}><h1><a href=/{i}>Head {i}</a></h1>"
        "<div class=lead>Lead {i}</div><div class=body><p>{long}</p><p>End {i}</p></div></{e}><div class=end>Printed weekly</div>"
    )
    texts = article_texts(spark, [page.format(e=element, i=i, long=f"word{i} " * 90) for i in range(6)])
    assert texts == [f"Head {i}\n\nLead {i}\n\n{(f'word{i} ' * 90).strip()}\n\nEnd {i}" for i in range(6)]


PARAGRAPH = "<p>Made-up words of an article.</p>"
SHOWN = "Made-up words of an article."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article>{}<section id=related-work><p>Kept</section><div class=share-prices>Too</div></article>", "{}\n\nKept\n\nToo"),
        ("<article>{}<h2 id=search>The search</h2><div class='share-buttons'>Post</div></article>", "{}\n\nThe search"),
        ("<div id=header>Site</div><div id=main-wrapper><header>Site</header>{}</div>", "{}"),
        ("<body><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>{}<ul><li><a href=/a>About</a></ul>", "{}"),
        ("<body>{}<p class=footer>F</p><p class=ad>A</p><li class=comment>C</li><p>End", "{}\n\nEnd"),
        ("<form id=page><main><h1>Head</h1>{}</main></form><form>Mail <p>us</form>", "Head\n\n{}"),
        ("<div title='a > b'>{}</div><a name=x>plain", "{}\n\nplain"),
    ],
)
def test_elements_are_judged_by_kind_and_name(page, text):
    assert html_text.main_text(page.format(PARAGRAPH)) == text.format(SHOWN)


@pytest.mark.parametrize("part", ["<a b ", "<div>", "<a '>' ", "<a x=\"", "<script ", "</section>", "<li>x"])
def test_time_for_broken_markup_grows_with_its_length(part):
    def seconds(count):
        began = time.process_time()
        html_text.main_text("<div>" * 500 + part * count)
        return time.process_time() - began

    # Four times the length would take sixteen times as long if parts were searched again.
    assert seconds(80_000) < 10 * seconds(20_000) + 0.2


def test_texts_with_the_vector_of_a_container_are_the_template(spark):
    notice = "<div class=x>Closed on Monday</div>"
    pages = [
        f"<div class=top>Our made-up paper</div>{notice if i != 2 else ''}<div class=c><p>Text {i} is long enough</p>"
        f"{'<p>As ever</p>' if i else ''}</div>"
        for i in range(5)
    ]
    rows = spark.createDataFrame([("a", p) for p in [*pages, pages[0]]], "host string, html string")
    vectors = {}
    for n, page in enumerate(map(html_text.Page, [*pages, pages[0]])):
        for token in [*page.key, *map(page.token, page.blocks)]:
            vectors.setdefault(token, [0] * 6)[n] += 1
    containers = {tuple(vectors[k]) for p in pages for k in html_text.Page(p).key}
    texts = {page.token(b) for page in map(html_text.Page, pages) for b in page.blocks}
    want = {t for t in texts if tuple(vectors[t]) in containers and sum(map(bool, vectors[t])) > 3}
    [found] = html_text.templates(rows).collect()
    assert set(found.fixed) == want and len(want) == 2
    # "As ever" stands on most pages too, but inside the article.
    assert html_text.main_text(pages[1], want) == "Text 1 is long enough\n\nAs ever"


def test_two_pages_show_a_template_and_no_pages_none(spark):
    assert article_texts(spark, [f"<div>Our made-up paper</div><div class=c><p>Text {i}</div>" for i in range(2)]) == ["Text 0", "Text 1"]
    assert article_texts(spark, ["<div>Same</div><p>page"] * 3) == ["Same\n\npage"] * 3
    none = spark.createDataFrame([], "page_id long, url string, html string, host string, text string")
    assert html_text.extract_text(none, ["page_id", "host", "text"]).count() == 0


@pytest.mark.parametrize("table", ["documents", "none"])
def test_stages_keep_the_columns(spark, sf001, documents, table):
    docs = documents[0] if table == "documents" else documents[0].limit(0)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        found = stage(spark, docs, sf001)
        assert found.columns == docs.columns
        assert (found.count() == 0) == (table == "none")
