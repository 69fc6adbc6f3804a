"""Segment phone users by when and where they are active, on Spark.

The package validates raw event, subscriber, antenna and city lines, folds every
event onto a 168-slot hour-of-week grid, builds one activity profile per
(client, antenna) pair, clusters the profiles with k-means, scores new events
against saved centres, measures cluster quality, places antennas in city
polygons and exports segments joined with demographics.

Everything is expressed with DataFrame operations so that Catalyst plans the
work; only cluster centres (k x 168 numbers) and scalar metrics reach the
Spark driver.
"""

SLOTS = 168
"""Hours in a week: slot 0 is Monday 00h, slot 167 is Sunday 23h."""
