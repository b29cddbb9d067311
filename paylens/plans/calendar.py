"""The standard reporting calendar used by the ready-to-run reports.

``AS_OF`` is the dashboard date (its year to date is the dashboard period),
``RESEARCH_START``/``RESEARCH_END`` the merchant research period and
``YEAR_START``/``YEAR_END`` the analysis year.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2025, 8, 31)
YTD_START, YTD_END = dt.date(2025, 1, 1), AS_OF
RESEARCH_START, RESEARCH_END = dt.date(2025, 6, 1), dt.date(2025, 8, 31)
YEAR_START, YEAR_END = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
# One payer's history: the busiest payer and the client name it is looked up at.
HISTORY_PAYER, HISTORY_CLIENT = "4242424", "ООО «Северный ветер 33»"
