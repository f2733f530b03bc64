"""ERP analytics on Spark: raw and typed layers, monthly product facts, slow-moving
flags, demand segments, data tests, KPIs and dashboard reports.

Runnable jobs live in `erpflow.plans.jobs`; the operators they compose are in
`erpflow.operators`, source readers and sinks in `erpflow.sources`, column helpers in
`erpflow.functions` and streaming jobs in `erpflow.streaming`.
"""
