"""Spark jobs that keep a back-office (ERP) system and an online sales channel in step.

The package turns a queue of stock changes into regional availability feeds, reconciles
those feeds with the channel's catalogue into batched adjustments and audit logs,
publishes customer price lists as chunked JSON documents, and converts flat order and
payment messages into validated records with promised delivery dates.

Every operator is a ``DataFrame -> DataFrame`` function: it declares the work with the
DataFrame API and leaves physical planning to Catalyst and adaptive execution.
"""

__version__ = "0.1.0"
