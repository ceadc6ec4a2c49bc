"""switchyard: contact-centre operations analytics on Apache Spark.

The library cleans raw phone-switch call logs with auditable rules, reports data
quality and reconciles totals, turns rosters, badge scans and agent-state events
into attendance records, grades operational KPIs, and anonymises personal data
while keeping tables joinable. Every operator is a DataFrame transformation.
"""

__version__ = "0.1.0"
