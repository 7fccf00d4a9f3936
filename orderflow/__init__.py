"""orderflow: an online shop's back-end data work as Spark DataFrame jobs.

Pricing and order totals, stock movement, guarded batches of changes,
integrity checks, column encryption, restricted views, change auditing and
security-log reports, all expressed with Spark's own DataFrame functions so
that Catalyst plans them and they scale with the cluster.

Sub-packages:

* ``sources``   - explicit table schemas, typed loading, security-log scans
* ``functions`` - reusable column expressions (cleaning, money, crypto, masks)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs that read a table folder and return or write results
* ``streaming`` - Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
