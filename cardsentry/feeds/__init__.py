"""The three daily file feeds: transactions, terminal snapshots and the passport blacklist."""

from cardsentry.feeds.sheets import BlacklistFeed, TerminalsFeed
from cardsentry.feeds.transactions import TransactionsFeed

TRANSACTIONS_FEED = TransactionsFeed()
TERMINALS_FEED = TerminalsFeed()
BLACKLIST_FEED = BlacklistFeed()
FEEDS = (TRANSACTIONS_FEED, TERMINALS_FEED, BLACKLIST_FEED)
FEED_TABLES = tuple(feed.table for feed in FEEDS)
