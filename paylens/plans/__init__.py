"""Reports and jobs: payer dashboard, merchant reports, histories, analytics."""
