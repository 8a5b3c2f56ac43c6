"""Management and front-office reports."""
