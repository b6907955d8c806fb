"""Predictive models that complement the KPIs: cart abandonment, customer churn and product recommendations."""
