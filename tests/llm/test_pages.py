import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from botsight.llm import web_archive as wa
from botsight.llm.queries import URL_RULES
from botsight.llm.url_rules import judge_urls, path_templates

PAGES = "page_id long, url string, html string"


def split_url(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    for mark in "#?":
        rest = rest.split(mark)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def longest_rule(host, path):
    fitting = [(len(h + p), h + p, v) for v, h, p in URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return max(fitting)[1:] if fitting else (None, None)


def test_rules_decide_and_templates_fill_in(spark):
    rng = random.Random(1)
    urls = [f"http://{h}{p}" for h in ("a.net", "NET", "x.Example.net", "b.example.com", "example.com", "o.org", "notorg", "É.org")
            for p in ("", "/", "/en/1", "/de/x?y=/z", "/fr/2#q", "?a/b", "//", "/fr")]
    urls += [None, "", "no scheme/de/", "a://b://c/d", "://", "http:///x", "x\n://a.net/1"]
    # Under this host, rules block a folder's numbered pages; others of its folders are never judged.
    urls += [f"http://shop.example.com/de/{rng.randrange(10**6)}" for _ in range(30)] + [f"http://shop.example.com/es/{i}" for i in range(30)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in judge_urls(pages, URL_RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = split_url(url)
        rule, verdict = longest_rule(host, path)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        assert got[i]["verdict"] == (verdict or got[i]["verdict"]) in ("allow", "block")
        if url and "/es/" in url:
            assert got[i]["verdict"] == "allow" and got[i]["template"].endswith("/es/*")
    assert judge_urls(pages.where("false"), URL_RULES).count() == 0


def test_impure_templates_spread_their_verdict(spark):
    """Pages of one folder, most of them judged by a narrower rule."""
    urls = [f"http://h.com/a/{i}/spam" for i in range(40)] + [f"http://h.com/a/{i}/other" for i in range(4)] + ["http://h.com/b/x"]
    rules = [("block", "h.com", f"/a/{i}/spam") for i in range(30)]
    pages = spark.createDataFrame(enumerate(urls), "page_id long, url string")
    got = {r["url"]: r["verdict"] for r in judge_urls(pages, rules).collect()}
    assert got["http://h.com/a/39/spam"] == "block"
    assert got["http://h.com/a/1/other"] == "allow" and got["http://h.com/b/x"] == "allow"


def test_deep_siblings_are_judged_apart(spark):
    """Rules block most pages of one folder four levels down; the folder beside it is clean."""
    urls = [f"http://h.com/a/b/c/{folder}/{i}.html" for folder in ("bad", "good") for i in range(40)]
    rules = [("block", "h.com", f"/a/b/c/bad/{i}.") for i in range(30)] + [("allow", "h.com", f"/a/b/c/good/{i}.") for i in range(5)]
    urls.append("http://h.com/" + "x/" * 500 + "9")
    got = {r["url"]: r for r in judge_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string"), rules).collect()}
    assert {got[u]["verdict"] for u in urls if "/bad/" in u} == {"block"}
    assert {got[u]["verdict"] for u in urls if "/good/" in u} == {"allow"}
    assert got[urls[-1]]["template"] == "h.com/" + "x/" * 500 + "*"


def tree_by_hand(paths):
    """Templates of {(host, path): (urls, blocked, judged)}, one parent after the other."""
    named = {}

    def grow(template, members, depth):
        branches = {}
        for key in members:
            parts = key[1].removeprefix("/").split("/")
            branches.setdefault(parts[depth] + "/" * (len(parts) > depth + 1), []).append(key)
        urls, blocked, judged = (sum(paths[k][i] for k in members) for i in range(3))
        merged = {}
        for segment, own in branches.items():
            own_blocked, own_judged = (sum(paths[k][i] for k in own) for i in (1, 2))
            share = blocked / judged if judged else 0
            alike = 0 < own_judged < judged and abs(own_blocked / own_judged - share) <= 2 * (share * (1 - share) / own_judged) ** 0.5
            word = segment.removesuffix("/")
            varies = re.fullmatch(r"[0-9]+([.][A-Za-z0-9]{1,5})?", word) or len(word) >= 40 or len(branches) >= 20 and urls < 3 * len(branches)
            name = "*" + segment[len(word):] if varies or alike else segment
            longer = template.removesuffix("/") + "/" + name if name else template
            for key in own:
                if segment.endswith("/"):
                    merged.setdefault(longer, []).append(key)
                else:
                    named[key] = longer
        for longer, own in merged.items():
            grow(longer, own, depth + 1)

    for host in {h for h, _ in paths}:
        grow(host, [k for k in paths if k[0] == host], 0)
    return named


def test_templates_equal_a_tree_built_by_hand(spark):
    rng = random.Random(8)
    paths = {}
    for _ in range(600):
        depth = rng.randint(0, 6)
        path = "".join("/" + rng.choice(["a", "b", "c", "", str(rng.randrange(50)), f"w{rng.randrange(200)}"]) for _ in range(depth))
        urls = rng.randint(1, 4)
        judged = rng.randint(0, urls)
        paths[rng.choice(["x.com", "y.com"]), path] = (urls, rng.randint(0, judged) if "/a" in path else 0, judged)
    rows = spark.createDataFrame([(*k, *v) for k, v in paths.items()], "host string, path string, urls long, blocked long, judged long")
    assert {(r["host"], r["path"]): r["template"] for r in path_templates(rows).collect()} == tree_by_hand(paths)


def test_archives_return_what_was_written(spark, scratch_dir):
    html = ["<p>é</p>", "<p>é</p>", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n", None, "", "x" * 100_000, "z"]
    urls = ["http://b.a/x", "http://a.a/y z\r\n", None, "http://b.a/x", "no scheme", "http://c", "http://c/?q", "HTTP://B.a/x"]
    rows = [(i, u, h) for i, (u, h) in enumerate(zip(urls, html, strict=True))] + [(None, None, "z"), (0, urls[0], html[0])]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    got = wa.archive_pages(pages, path=f"{scratch_dir}/archive").orderBy("range_no", "position").collect()
    largest = {}
    for i, _, h in rows:
        largest[h or ""] = max(largest.get(h or "", -1), -1 if i is None else i)

    def expected(i, h):
        payload = (h or "").encode()
        refers_to = largest[h or ""] if largest[h or ""] != i else None
        return (-1 if i is None else i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if refers_to is None else "revisit", refers_to)

    found = [(-1 if r["page_id"] is None else r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got]
    assert sorted(found, key=str) == sorted((expected(i, h) for i, _, h in rows), key=str)
    order = [wa._order(r.asDict()) for r in got]
    assert order == sorted(order)


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy"), (3, "c", "xyz"), (4, "d", "xyz")], PAGES)
    assert {r["page_id"]: r["refers_to"] for r in wa.with_revisits(pages, 3).collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_runs_merge_into_one_order(spark):
    rng = random.Random(2)
    captures = [{"url_key": rng.choice("abc"), "captured_at": str(rng.randrange(3)), "page_id": rng.choice([None, *range(9)])} for _ in range(200)]
    for k in (0, 1, 2, 3, 7):
        runs = [sorted(captures[i::k], key=wa._order) for i in range(k)]
        assert list(map(wa._order, wa.LoserTree(runs))) == (sorted(map(wa._order, captures)) if k else [])
    rows = [(*[c["url_key"], c["captured_at"], c["page_id"]], 0, "", "response", None, f"f{i % 3}", i, 1) for i, c in enumerate(captures)]
    table = spark.createDataFrame(sorted(rows, key=lambda r: (r[7], r[0], r[1], -1 if r[2] is None else r[2])), wa.CAPTURE).coalesce(1)
    merged = wa.merge_runs(table, range_rows=30)
    assert merged.select(F.countDistinct("range_no")).first()[0] > 3
    assert [wa._order(r.asDict()) for r in merged.orderBy("range_no", "position").collect()] == sorted(map(wa._order, captures))
    assert wa.archive_pages(spark.createDataFrame([], PAGES)).count() == 0
