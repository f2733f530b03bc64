"""Runnable jobs, the batch chain and the reference SQL that states what jobs return."""
