"""Code vocabularies of the salary survey.

These values define what the cleaning view decodes; they must stay exactly as
written (case-sensitive codes, display labels and their order).
"""

# Experience level codes and their display names, in display order.
LEVEL_NAMES = {
    "EN": "Entry-level/Junior",
    "MI": "Mid-level/Intermediate",
    "SE": "Senior-level/Expert",
    "EX": "Executive-level/Director",
}
KNOWN_LEVELS = list(LEVEL_NAMES.values())
UNKNOWN = "Unknown"

# Experience level code to ordinal (1 = entry ... 4 = executive).
LEVEL_ORDINALS = {"EN": 1, "MI": 2, "SE": 3, "EX": 4}

# Employment (contract) type codes and their display names.
EMPLOYMENT_NAMES = {
    "PT": "Part-time",
    "FT": "Full-time",
    "CT": "Contract",
    "FL": "Freelance",
}

# Company size codes, their display names and ordinals.
SIZE_NAMES = {"S": "Small", "M": "Medium", "L": "Large"}
SIZE_ORDINALS = {"S": 1, "M": 2, "L": 3}
SIZE_CODES = list(SIZE_NAMES)

# Country (ISO 3166-1 alpha-2) to region, for employees and companies alike.
REGIONS = {
    "North America": ["US", "CA"],
    "Europe": ["GB", "DE", "FR", "PL", "IT", "NL", "RO", "GR", "BG", "CZ", "ES", "PT"],
    "Asia": ["IN", "SG", "PH", "PK", "JP", "VN", "MY", "CN"],
    "Oceania": ["AU"],
    "Africa": ["NG", "GH", "CV", "TN"],
    "Latin America": ["AR", "BR", "CL", "BO"],
}
OTHER_REGION = "Other"

# Remote ratio (percent) to remote-work type.  The trend-by-size chart calls
# on-site work "No Remote"; the share charts call it "No Remote Work".
REMOTE_TYPES = {0: "No Remote Work", 50: "Partially Remote", 100: "Fully Remote"}
REMOTE_TYPES_SHORT = {0: "No Remote", 50: "Partially Remote", 100: "Fully Remote"}
REMOTE_RATIOS = [0, 50, 100]

# Column order of the cleaning view.
CLEAN_COLUMNS = [
    "WorkYear", "ExperienceLevel", "ExperienceLevelName", "EmploymentType",
    "EmploymentTypeName", "JobTitle", "Salary", "SalaryCurrency", "SalaryInUSD",
    "EmployeeResidence", "RemoteRatio", "CompanyLocation", "CompanySize",
    "EmployeeRegion", "CompanyRegion",
]

# Column order of the raw survey table and of a headed upload file.
RAW_COLUMNS = [
    "work_year", "experience_level", "employment_type", "job_title", "salary",
    "salary_currency", "salary_in_usd", "employee_residence", "remote_ratio",
    "company_location", "company_size",
]
RAW_TYPES = {
    "work_year": "int", "experience_level": "string", "employment_type": "string",
    "job_title": "string", "salary": "bigint", "salary_currency": "string",
    "salary_in_usd": "int", "employee_residence": "string", "remote_ratio": "int",
    "company_location": "string", "company_size": "string",
}
