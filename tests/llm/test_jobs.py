"""Text jobs against plain one-text-at-a-time versions, over the given tables and odd rows."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.conftest import data_root
from tillbook.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request) -> str:
    return f"{data_root()}/{request.param}"


def table(spark, location: str, name: str) -> dict:
    return {r[0]: r for r in spark.read.parquet(f"{location}/{name}.parquet").collect()}


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_url_verdicts(spark, location):
    rows = {r["page_id"]: r for r in jobs.url_verdicts(spark, location).collect()}
    pages = table(spark, location, "pages")
    assert rows.keys() == pages.keys()
    for page_id, page in pages.items():
        _, found, rest = (page["url"] or "").partition("://")
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest, re.S).groups() if found else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [r for r in jobs.URL_RULES
                   if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fitting, key=len, default=None)
        assert tuple(rows[page_id])[:5] == (page_id, host, path, rule, jobs.URL_RULES.get(rule, "allow"))


def test_page_texts_are_the_articles(spark, location):
    rows = {r["page_id"]: r for r in jobs.page_texts(spark, location).collect()}
    pages = table(spark, location, "pages")
    assert rows.keys() == pages.keys()
    for page_id, page in pages.items():
        article = re.search(r"<article>(.*?)</article>", page["html"] or "", re.S)
        blocks = re.split(r"</?(?:p|h1|article)>", article[1]) if article else []
        texts = [" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "<br" in b else "", b)).split()) for b in blocks]
        assert rows[page_id]["text"] == "\n".join(t for t in texts if t)
        assert rows[page_id]["n_chars"] == len(rows[page_id]["text"])


def test_source_mix_meets_its_targets(spark, location):
    rows = jobs.source_mix(spark, location).collect()
    docs = table(spark, location, "documents")
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(d["text"] or "")) for i, d in docs.items()}
    by_source = defaultdict(list)
    for row in rows:
        by_source[docs[row["doc_id"]]["source"]].append(row)
        assert row["taken"] <= 3 * row["size"] and row["taken"] == row["copies"] * row["size"]
        assert all(0 <= p <= 1 for p in row["positions"])
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    sizes = {s: sum(r["size"] for r in by_source[s]) for s in names}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        level = left / sum(weights[s] for s in names if s not in full)
        more = {s for s in names if s not in full and level * weights[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    for source, own in by_source.items():
        target = 3 * sizes[source] if source in full else level * weights[source]
        assert own[0]["source_size"] == sizes[source]
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
    assert rows == jobs.source_mix(spark, location).collect()


def test_quality_statistics(spark, location):
    rows = {r["doc_id"]: r for r in jobs.quality_verdicts(spark, location).collect()}
    docs = table(spark, location, "documents")
    assert rows.keys() == docs.keys()
    for doc_id, doc in docs.items():
        text = doc["text"] or ""
        words = WORD.findall(text)
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        expected = (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")),
                    sum(lines.values()) - len(lines), len(repeated))
        assert tuple(rows[doc_id])[1:6] == expected
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert rows[doc_id]["base_failed"] == failed and not (failed and rows[doc_id]["kept"])


def test_quality_keeps_good_documents_and_drops_junk(spark, sf001):
    labels = table(spark, sf001, "labels")
    rows = jobs.quality_verdicts(spark, sf001).where("not base_failed").collect()
    kept = {r["doc_id"]: r["kept"] for r in rows if r["doc_id"] in labels}
    good = [k for i, k in kept.items() if labels[i]["quality"] == 1]
    bad = [k for i, k in kept.items() if labels[i]["quality"] == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_near_duplicate_groups(spark, location):
    rows = {r["doc_id"]: r for r in jobs.near_duplicate_groups(spark, location).collect()}
    docs = table(spark, location, "documents")
    prints = {}
    for doc_id, doc in docs.items():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), doc["text"] or "")
        words = WORD.findall(text)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in docs}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(docs)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in rows.items()} == {
        i: (f"{prints[i]:016x}", top(i)) for i in docs}


def test_languages_of_held_out_documents(spark, location):
    rows = jobs.document_languages(spark, location).collect()
    docs = table(spark, location, "documents")
    assert {r["doc_id"] for r in rows} == docs.keys()
    asked = right = 0
    for row in rows:
        doc = docs[row["doc_id"]]
        assert row["held_out"] == held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in doc["text"] or ""))
        if row["held_out"] and doc["lang"] and row["lang_pred"] != "und":
            asked += 1
            right += row["lang_pred"] == doc["lang"]
    assert right >= 0.97 * asked > 0


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = table(spark, sf001, "labels")
    rows = [r for r in jobs.toxicity_scores(spark, sf001).collect() if r["held_out"] and r["doc_id"] in labels]
    toxic = [r["score"] for r in rows if labels[r["doc_id"]]["toxic"] == 1]
    clean = [r["score"] for r in rows if labels[r["doc_id"]]["toxic"] == 0]
    wins = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert wins >= 0.8 * len(toxic) * len(clean) > 0


def test_benchmark_contamination(spark, location):
    rows = {r["doc_id"]: r for r in jobs.benchmark_contamination(spark, location).collect()}

    def words(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    items = defaultdict(set)
    for item_id, item in table(spark, location, "benchmark").items():
        own = words(item["text"])
        for i in range(max(len(own) - 12, 1) if own else 0):
            items[tuple(own[i:i + 13])].add(str(item_id))
    lengths = set(map(len, items))
    for doc_id, doc in table(spark, location, "documents").items():
        own, hit, found = words(doc["text"]), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in items:
                    hit |= set(range(i, i + n))
                    found |= items[tuple(own[i:i + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(rows[doc_id])[:6] == (doc_id, len(own), len(hit), len(found), digest,
                                           bool(hit) and 20 * len(hit) >= len(own))


def test_secret_findings(spark, location):
    rows = {r["doc_id"]: r for r in jobs.secret_findings(spark, location).collect()}
    kinds = ("assign", "access", "hex")
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    for doc_id, doc in table(spark, location, "documents").items():
        text = doc["text"] or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = [f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found)]
        row = rows[doc_id]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(k == i for _, k, _ in found) for i in range(3)]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(","))


def test_stand_ins_for_personal_data(spark, location):
    rows = {r["doc_id"]: r for r in jobs.pseudonymised_documents(spark, location).collect()}
    email = re.compile(r"[\w.]+@[\w.]+\w")
    seen = {}
    for doc_id, doc in table(spark, location, "documents").items():
        row = rows[doc_id]
        if not row["n_replaced"]:
            assert row["text"] == doc["text"]
            continue
        for old, new in zip(email.findall(doc["text"]), email.findall(row["text"]), strict=True):
            assert old != new and seen.setdefault(old, new) == new
        assert len(row["text"].split()) == len(doc["text"].split())
    assert len(set(seen.values())) == len(seen)
