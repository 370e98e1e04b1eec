"""A small table of urls labelled by what their sites are about.

``BLOCKED`` lists words by which gambling, drug, adult, loan, counterfeit, get-rich and piracy sites
name themselves, ``ORDINARY`` words of everyday sites. Every word stands in each of ``FRAMES``, so
suffixes, subdomains and words such as "online" are equally common under both labels, and a model can
only learn from the words. All urls are made up. Sites named in other words are allowed unless their
letters resemble a listed word; leave words out with ``without`` to measure how many are missed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

BLOCKED = """
baccarat bet betting bingo blackjack bookie casino gamble gambling jackpot lotto lottery poker roulette slot slots
wager cialis diazepam meds opioid oxycodone pharmacy pill pills steroid tramadol valium viagra xanax adult anal babes
bdsm blowjob cams camgirl erotic escort escorts fetish hentai hookup horny milf naked nude nudes porn porno sex sexy
sluts strip swinger tits xxx cashadvance fastcash loan loans payday quickloan badcredit debtrelief counterfeit fakeid
knockoff replica replicas rolexcopy clickbank doubler earnmoney getrich giveaway makemoney moneyfast ponzi prizes
profits pumpsignal winner crack cracked keygen nulled pirated torrent torrents warez
""".split()
#: The last lines hold ordinary words that contain blocked ones, or most of their letters.
ORDINARY = """
academy airport archive art astronomy athletics author bakery bank baseball bicycle biology bird book bookshop bridge
builder camera camping car cathedral charity chemistry church cinema city climate clothes coffee college computer
concert cook council country cricket culture cycling dance dentist design doctor education energy engineer events
family farmer fashion festival film fishing flower food football forest furniture gallery garden geography government
grammar guide hardware health heritage history holiday hospital hotel house insurance island journal kitchen language
law library linux literature magazine maps market maths medicine mountain museum music nature news observatory office
opera orchestra outdoor paint parents parish parliament pets philosophy photo physics pizza planet poetry police
politics pottery printing project radio railway recipe research restaurant review river robot running sailing school
science sculpture society software sport stories student studio summer swimming teacher technology television tennis
theatre tools town toys traffic train travel university vegetable village walking water weather wedding wildlife wine
winter wood workshop world writer yoga youth
acorn alphabet analysis assassin basement better canal caterpillar class cornwall drugstore elizabeth essex hornet
middlesex nudge pillar pillow popcorn scunthorpe sextant sussex therapist thorn unicorn
""".split()
FRAMES = (
    ("{}.com", "/"),
    ("www.{}.co.uk", "/index.html"),
    ("{}-online.net", "/about"),
    ("my{}.info", ""),
    ("the-{}-club.org", "/page/2"),
    ("{}24.de", "/start.php"),
    ("shop.{}hub.com", "/item/77"),
    ("best-{}.eu", "/list"),
    ("top{}.io", "/a/b/c"),
    ("host.org", "/{}/index.htm"),
    ("sites.net", "/user/{}-page"),
    ("blog.org", "/2019/05/{}.html"),
)


def labelled_urls(spark: SparkSession, without: Collection[str] = ()) -> DataFrame:
    """``host, path, label`` (1: block) of every word in every frame."""
    rows = [
        (host.format(word), path.format(word), label)
        for words, label in ((BLOCKED, 1.0), (ORDINARY, 0.0))
        for word in words
        if word not in without
        for host, path in FRAMES
    ]
    return spark.createDataFrame(rows, "host string, path string, label double")
