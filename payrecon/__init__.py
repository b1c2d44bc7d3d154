"""Payment reconciliation and sales-territory reporting on Spark.

Orders of one gateway and payments of another are credited to a two-level
sales hierarchy (head, then area sales manager) through a territory map, with
money and active-outlet counts per manager, head subtotals and a grand total
that also carries the payments no manager can be credited with.
"""

from payrecon.plans.reconciliation import Reconciliation

__all__ = ["Reconciliation"]
