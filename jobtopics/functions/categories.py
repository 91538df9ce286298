"""The 26 topic categories of the sustainability taxonomy, as used in outputs.

Names are underscored exactly as they appear as panel column names.  One name
holds a comma, so category lists are never split on commas.
"""

# The 26 category names, in alphabetical order.
CATEGORIES = [
    "Access_&_Affordability",
    "Air_Quality",
    "Business_Ethics",
    "Business_Model_Resilience",
    "Competitive_Behavior",
    "Critical_Incident_Risk_Management",
    "Customer_Privacy",
    "Customer_Welfare",
    "Data_Security",
    "Ecological_Impacts",
    "Employee_Engagement,_Diversity_&_Inclusion",
    "Employee_Health_&_Safety",
    "Energy_Management",
    "GHG_Emissions",
    "Human_Rights_&_Community_Relations",
    "Labor_Practices",
    "Management_of_the_Legal_&_Regulatory_Environment",
    "Materials_Sourcing_&_Efficiency",
    "Physical_Impacts_of_Climate_Change",
    "Product_Design_&_Lifecycle_Management",
    "Product_Quality_&_Safety",
    "Selling_Practices_&_Product_Labeling",
    "Supply_Chain_Management",
    "Systemic_Risk_Management",
    "Waste_&_Hazardous_Materials_Management",
    "Water_&_Wastewater_Management",
]

# Confidence labels a classifier reply may carry; anything else reads as "low".
CONFIDENCE_LEVELS = ["high", "medium", "low"]
