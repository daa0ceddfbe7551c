import random
import re

from pyspark.sql import functions as F

from tidewater.llm import personal_data as private
from tidewater.llm import urls

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind == "ip" and all(int(part) < 256 for part in value.split(".")),
            "card": 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
            "phone": 8 <= len(digits) <= 15}[kind]


def test_base_spans_equal_plain_patterns(spark):
    # made-up text: random joins of number and address fragments
    draw = random.Random(3)
    parts = ["1", "22", "@", "a", ".", "b.c", "-", " ", "+", "(", ")", "4111 1111 1111 1111", "😀", "_", "x-y@d.e", "255.1.2.3"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(1500)]
    texts += [None, "", "1" * 20_000, "1 " * 30_000, "a" * 50_000 + "@b.c", "1.2.3.4.5.6.7.8 +1 2-34.5678.90", "12," * 300_000, "a@b.c " * 700]
    rows = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, base int")
    found = {row["doc_id"]: [tuple(span) for span in row["base"]] for row in private.find_personal_data(rows.repartition(8)).collect()}
    for i, text in enumerate(texts):
        assert found[i] == [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
                            for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
    assert private.find_personal_data(rows.limit(0)).count() == 0


def test_masking_adds_credentials_and_keeps_the_rest(spark):
    # credentials and addresses made up for the test
    secret = "0123456789abcdef0123"
    texts = [f"set password={secret} for é.b@c.de now"] * 30 + ["the item code QRT7LLOP2MNZX is fine"] * 30 + [None, ""]
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, spans string")
    masked = {row["doc_id"]: row for row in private.mask_personal_data(rows).collect()}
    assert masked[0]["text"] == "set password=<secret> for é<email> now" and masked[0]["spans"] == "x"
    assert [masked[i]["text"] for i in range(30, 62)] == texts[30:]


def test_names_addresses_and_accounts_are_found(spark):
    # people, addresses and account numbers made up for the test
    cases = {
        "ask Mary Miller today": "ask <person> today", "dear Mr. Brown, hello": "dear <person>, hello",
        "she lives at 12 Oak Tree Road now": "she lives at <address> now", "er wohnt Lindenstraße 7": "er wohnt <address>",
        "chez 8, rue de Rivoli": "chez <address>", "IBAN GB82 WEST 1234 5698 7654 32 please": "IBAN <account> please",
        "pay DE89370400440532013000": "pay <account>", "ref XX12 ABCD 5555 ABCD 777 here": "ref XX12 ABCD 5555 ABCD 777 here",
        "John ABC-Works sells 20000 Great Way": "John ABC-Works sells 20000 Great Way", "The Other Thing": "The Other Thing",
    }
    texts = list(cases) * 20  # labelers are weighed by how often they agree
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {texts[row["doc_id"]]: row["text"] for row in private.mask_personal_data(rows).collect()} == cases


def test_overlapping_spans_are_masked_as_one(spark):
    # numbers and addresses made up for the test
    rows = spark.createDataFrame([(1, "to +49 151 12345678.jane@x.org, b@c.de")], "doc_id long, text string")
    assert private.mask_personal_data(rows).first()["text"] == "to <phone>, <email>"


def test_reliabilities_trust_agreeing_labelers():
    belief = private.reliabilities({"111": 90, "110": 10, "000": 900, "001": 50, "100": 5})
    assert belief["111"] > 0.99 and belief["000"] < 0.01 and belief["001"] < 0.1


def test_hosts_paths_and_longest_rule(spark):
    cases = {
        "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://m.example.com/de/7": ("m.example.com", "/de/7", "example.com/de/", "block"),
        "http://x.net?q=/a": ("x.net", "", None, None),
        "x://org/fr/://net/": ("org", "/fr/://net/", "org/fr/", "allow"),
        "no address": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
    }
    rows = spark.createDataFrame([(url,) for url in cases], "url string")
    parts = rows.select("url", urls.host_of(rows["url"]).alias("host"), urls.path_of(rows["url"]).alias("path"))
    found = parts.select("url", "host", "path", *urls.fitting_rule(parts["host"], parts["path"])).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == cases


def test_bad_templates_are_blocked(spark):
    pages = [(i, "a.org", f"/spam/{i}", 1) for i in range(40)] + [(i, "a.org", f"/news/item-{i}", 0) for i in range(40, 80)]
    pages += [(i, "b.org", f"/{chr(97 + i % 26)}{chr(97 + i // 26)}/x", 1) for i in range(80, 160)]
    pages += [(500, "a.org", "/spam/new7", None), (501, "c.org", "/a", 1), (502, "", "", None), (502, "", "", None)]
    found = urls.template_verdicts(spark.createDataFrame(pages, "page_id long, host string, path string, bad int")).collect()
    verdict = {row["page_id"]: row["verdict"] for row in found}
    assert len(found) == len(pages)
    assert {i for i in verdict if verdict[i] == "block"} == {*range(40), *range(80, 160), 500}
    assert urls.template_verdicts(spark.createDataFrame([], "page_id long, host string, path string, bad int")).count() == 0


def test_similar_branches_merge_at_every_level(spark):
    # one bad page a branch: /shop/<colour>/x is too little alone
    colours = ["red", "blue", "green", "black", "white", "pink"]
    pages = [(i, "a.org", f"/shop/{colour}/x", 1) for i, colour in enumerate(colours)]
    pages += [(100 + i, "a.org", f"/news/{colour}/x", 0) for i, colour in enumerate(colours * 9)]
    found = urls.template_verdicts(spark.createDataFrame(pages, "page_id long, host string, path string, bad int")).collect()
    assert {row["page_id"]: round(row["purity"], 3) for row in found} == {i: 0.875 if i < 100 else 0.018 for i, *_ in pages}


def test_unlabelled_pages_follow_their_template_or_host(spark):
    pages = [(i, "a.org", f"/spam/{i}", 1) for i in range(9)] + [(10 + i, "b.org", f"/news/{i}", 0) for i in range(90)]
    new = [(200, "a.org", "/spam/77", None), (201, "a.org", "/other/deeper/x", None), (202, "b.org", "/sports", None),
           (203, "c.org", "/spam/1", None)]
    found = urls.template_verdicts(spark.createDataFrame(pages + new, "page_id long, host string, path string, bad int")).collect()
    assert {row["page_id"]: row["verdict"] for row in found if row["page_id"] >= 200} == {
        200: "block", 201: "block", 202: "allow", 203: "allow"}


def test_pages_without_label_are_blocked_by_their_template(spark, mid_dir, monkeypatch):
    seen = []
    judge = urls.template_verdicts
    monkeypatch.setattr(urls, "template_verdicts", lambda pages: seen.append(judge(pages)) or seen[0])
    urls.page_verdicts(spark, mid_dir)
    judged = seen[0].where("bad is null and host <> ''").collect()
    blocked = {row["page_id"] for row in judged if row["verdict"] == "block"}
    assert blocked and blocked == {row["page_id"] for row in judged if re.search(urls.UNWANTED, row["host"] + row["path"])}


def test_pages_on_unwanted_hosts_are_blocked(spark, mid_dir):
    found = urls.page_verdicts(spark, mid_dir).where("rule is null").collect()
    unwanted = re.compile("casino-win|cheap-pills|spam-farm|free-bets|adult-x|ads-track")
    blocked = {row["page_id"] for row in found if row["verdict"] == "block"}
    assert blocked and blocked == {row["page_id"] for row in found if unwanted.search(row["host"])}


def test_unwanted_words_are_whole_words(spark):
    cases = {"my-bets24.org": 1, "alphabets.org": 0, "onlinecasino.org": 1, "sussex.org": 0, "a.org/Poker/x": 1, "": None}
    rows = spark.createDataFrame([(host,) for host in cases], "host string")
    found = rows.select("host", urls.looks_bad(rows["host"], F.lit(""))).collect()
    assert {row[0]: row[1] for row in found} == cases
