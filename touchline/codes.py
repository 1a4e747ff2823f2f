"""Code values from the source system, which compares them ignoring case and trailing spaces."""

# person_object_roles.role_id
HEAD_COACH = "HC"
ASSISTANT_COACH = "AC"
COACH_ROLES = (HEAD_COACH, ASSISTANT_COACH)
DIRECTOR = "OD"

# contact_methods.contact_type_id
PRIMARY_EMAIL = "PEML"
EMAIL_CONTACT_TYPES = (PRIMARY_EMAIL, "ATEML")
PHONE_CONTACT_TYPES = ("HMFON", "WKFON", "CLFON", "OFON")

# registrations.registration_status and registrations.bgc_status
COMPLETED_PREVIOUSLY = "Completed_Previously"
NOT_REQUIRED = "Not_Required"
DONE_STATUSES = ("Provided", "Provided_HardCopy", COMPLETED_PREVIOUSLY)

# coach_classes.course_id and coach_classes.overall_status_id
CORE_COURSES = (52, 53, 54, 55)
COURSE_COMPLETED = "C"

# email_logs.email_type
TRAINING_REMINDER = "TRAINING_REMINDER"
REG_REMINDER = "REG_REMINDER"
BGC_REMINDER = "BGC_REMINDER"
VERIFICATION_CODE = "VERIFICATION_CODE"
CONTENT_PACKAGES = "CONTENT_PACKAGES"
REPORTED_EMAIL_TYPES = (
    TRAINING_REMINDER,
    REG_REMINDER,
    BGC_REMINDER,
    VERIFICATION_CODE,
    CONTENT_PACKAGES,
)

# seasons.season_id: ids at or above this value belong to the service's test seasons
FIRST_TEST_SEASON = 10000
