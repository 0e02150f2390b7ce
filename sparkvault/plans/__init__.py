"""The social-network warehouse: its model, jobs, reports and analyses."""
