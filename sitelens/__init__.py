"""sitelens: company facts from crawled web pages, as Spark DataFrame jobs.

The library turns a crawl snapshot (one row per fetch, with the rendered HTML)
and two seed lists (company web sites and funding news articles) into

* site profiles: e-mail addresses, phone numbers, a one-line description and
  the contact, legal and about pages of every listed company site, and
* funding rounds: the funding amount and publication date of every listed
  news article,

plus the building blocks of both (page text, headings, links, language,
mentions) as composable ``DataFrame -> DataFrame`` operators.  Every operator
is written with built-in Spark SQL expressions so that Catalyst can prune,
push down and fuse them.
"""

__all__ = ["session"]
