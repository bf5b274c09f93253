"""Models trained on the events. Predictive models are evaluated on held-out rows."""
