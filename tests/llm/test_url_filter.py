"""The URL classifier on real and made-up hosts, most of which its training table doesn't hold."""

import numpy as np
import pytest

from basketflow.llm import url_filter

ORDINARY = """github.io adidas.de www.nytimes.com.au essex.gov.uk scunthorpe-news.co.uk analytics.org www.spiegel.de lemonde.fr
elpais.es en.wikipedia.org stackoverflow.com www.bbc.co.uk docs.python.org arxiv.org www.gutenberg.org nature.com
www.deutschebahn.com cambridge.ac.uk www.rijksmuseum.nl louvre.fr museodelprado.es cityofchicago.org weather.gov
allrecipes.com www.chefkoch.de marmiton.org openstreetmap.org archive.org bergfex.at www.alpenverein.at""".split()
#: Made-up names of unwanted sites.
UNWANTED = """bestcasino77.com www.casino-royale.net online-poker-room.eu free-porn-tube.org xxxvideos24.com hot-sexcams.net
viagra-kaufen.de acheter-cialis.fr apuestas-deportivas.mx sportsbetting365.com megaslots.io paydayloans-now.co.uk
warez-download.ru torrents-free.org replicawatches-shop.com adserver3.net popunder-ads.com keygen-crackz.info
seospamtools.biz jackpotcity-slots.com""".split()


@pytest.fixture(scope="module")
def weights():
    return url_filter.train_url_classifier(url_filter.labelled_urls())


def test_ordinary_hosts_stay_and_unseen_ones_are_judged(spark, weights):
    pages = spark.createDataFrame(list(enumerate(f"https://{host}/en/7" for host in ORDINARY + UNWANTED)), "page_id long, url string")
    blocked = {r.host for r in url_filter.judge_urls(pages, {"nowhere/": "block"}, weights).where("verdict = 'block'").collect()}
    assert not blocked & set(ORDINARY)
    unseen = {*ORDINARY, *UNWANTED} - {host for host, *_ in url_filter.labelled_urls()}
    right = [host for host in unseen if (host in blocked) == (host in UNWANTED)]
    assert len(unseen) > 40 and len(right) >= 0.9 * len(unseen)


def test_scores_match_a_plain_sum(spark, weights):
    urls = ["http://a.org/x", "http://someplace.de", "http://casino.example.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, {"nowhere/": "block"}, weights).collect():
        text = r.host + r.path
        grams = [text[i : i + n] for n in url_filter.GRAM_LENGTHS for i in range(len(text) - n + 1)]
        one_each = [np.concatenate([f for f, _ in url_filter._features(url_filter.pa.array([g]))]) for g in grams]
        own = [features[-1] for g, features in zip(grams, one_each)]
        expected = 1 / (1 + np.exp(-(weights[own].sum() / np.sqrt(len(own)) + weights[-1])))
        assert r.score == pytest.approx(expected)
