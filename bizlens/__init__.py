"""bizlens: sales, billing and project-tracker analytics as Spark DataFrame jobs.

The package turns raw CRM, billing and tracker extracts into reporting tables:

* ``plans.leads``      - lead scoring: matched interactions, first response in
  business hours, contact-list history, activity counts, flags, tiers, scores.
* ``plans.staging``    - lead staging: campaign cost, opportunity value and
  per-product sales figures for recent leads.
* ``plans.billing``    - monthly recurring billing: account-month totals,
  final-bill valuation, month-on-month change and the monthly summary.
* ``plans.tracker``    - project and task flattening for the warehouse.
* ``plans.reports``    - dashboard tables computed from the lead scores.
* ``plans.interactions`` - interaction-log de-duplication, daily volume and
  person-level lead groups.
* ``plans.customers``  - customer life cycle, campaign returns, billing cohorts and
  amounts counted twice.
* ``plans.models``     - lead conversion propensity and account churn risk.
* ``streaming``        - incremental versions of the interaction and billing jobs.

Jobs take ``(spark, source_dir)`` plus an explicit ``as_of`` where dates matter;
the building blocks take and return DataFrames.

Every job is a lazy DataFrame plan; reading and writing stay in ``sources``.
"""

DEFAULT_AS_OF = "2026-02-26"
