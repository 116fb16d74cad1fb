"""End-to-end jobs and the named queries built on them.

Each query function takes ``(spark, tables_dir)``: it opens the back-office tables under
``tables_dir`` and returns the query's DataFrame. Jobs that must leave files behind
(messages, snapshots, outboxes) write them under a fresh folder in the shared checkpoint
folder and return what they wrote, read back.
"""
