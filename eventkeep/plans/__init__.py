"""Jobs: each reads the tables it needs from a data folder and returns a DataFrame.

``topic_reports`` works on the message topic, ``store_reports`` on the keyed table,
``offsets`` on the checkpoint's offset log, ``producer`` on publish requests and
``landing`` on landed text files. Streaming jobs live in :mod:`eventkeep.streaming`.
"""
