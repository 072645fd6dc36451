"""Named jobs over the shop, game-server, number-feed and request-topic tables.

Each job takes (spark, data_dir), reads the tables it needs from `data_dir`, and returns a
DataFrame. Jobs that write (tables, text folders, stream sinks) write under the session's
work folder and return what they wrote.
"""
