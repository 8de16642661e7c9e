"""Schemas for payments and their source datasets."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


PAYMENT_SCHEMA = _build_schema(
    _id=StringType(),
    physician_id=StringType(),
    date_payment=StringType(),
    payer=StringType(),
    amount=DoubleType(),
    physician_specialty=StringType(),
    nature_of_payment=StringType(),
)
PAYMENT_COLUMNS = tuple(PAYMENT_SCHEMA.names)
PAYMENT_VALUE_COLUMNS = PAYMENT_COLUMNS[1:]

MESSAGE_SCHEMA = _build_schema(
    topic=StringType(),
    partition_id=LongType(),
    msg_offset=LongType(),
    published_at=TimestampType(),
    msg_key=StringType(),
    msg_value=StringType(),
)
MESSAGE_ID = ("topic", "partition_id", "msg_offset")
# When a payment has several messages, the one that sorts last by these columns is the latest.
MESSAGE_ORDER = ("published_at", *MESSAGE_ID)

LINE_SCHEMA = _build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)
LINE_ID = ("file_id", "line_no")
HEADER_LINE = 1

DOCUMENT_SCHEMA = _build_schema(_id=StringType(), doc_json=StringType())

PRODUCT_SLOTS = range(1, 6)

# The 75 columns of a source CSV file in their standard order: column name -> CSV header name.
HEADER_NAMES = {
    "change_type": "Change_Type",
    "covered_recipient_type": "Covered_Recipient_Type",
    "teaching_hospital_ccn": "Teaching_Hospital_CCN",
    "teaching_hospital_id": "Teaching_Hospital_ID",
    "teaching_hospital_name": "Teaching_Hospital_Name",
    "physician_profile_id": "Physician_Profile_ID",
    "physician_first_name": "Physician_First_Name",
    "physician_middle_name": "Physician_Middle_Name",
    "physician_last_name": "Physician_Last_Name",
    "physician_name_suffix": "Physician_Name_Suffix",
    "recipient_address_line1": "Recipient_Primary_Business_Street_Address_Line1",
    "recipient_address_line2": "Recipient_Primary_Business_Street_Address_Line2",
    "recipient_city": "Recipient_City",
    "recipient_state": "Recipient_State",
    "recipient_zip_code": "Recipient_Zip_Code",
    "recipient_country": "Recipient_Country",
    "recipient_province": "Recipient_Province",
    "recipient_postal_code": "Recipient_Postal_Code",
    "physician_primary_type": "Physician_Primary_Type",
    "physician_specialty": "Physician_Specialty",
    **{
        f"physician_license_state_code{n}": f"Physician_License_State_code{n}"
        for n in range(1, 6)
    },
    "submitter": "Submitting_Applicable_Manufacturer_or_Applicable_GPO_Name",
    "payer_id": "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_ID",
    "payer": "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name",
    "payer_state": "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_State",
    "payer_country": "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Country",
    "total_amount_usdollars": "Total_Amount_of_Payment_USDollars",
    "date_of_payment": "Date_of_Payment",
    "number_of_payments": "Number_of_Payments_Included_in_Total_Amount",
    "form_of_payment": "Form_of_Payment_or_Transfer_of_Value",
    "nature_of_payment": "Nature_of_Payment_or_Transfer_of_Value",
    "city_of_travel": "City_of_Travel",
    "state_of_travel": "State_of_Travel",
    "country_of_travel": "Country_of_Travel",
    "physician_ownership_indicator": "Physician_Ownership_Indicator",
    "third_party_indicator": "Third_Party_Payment_Recipient_Indicator",
    "third_party_name": "Name_of_Third_Party_Entity_Receiving_Payment_or_Transfer_of_Value",
    "charity_indicator": "Charity_Indicator",
    "third_party_equals_recipient": "Third_Party_Equals_Covered_Recipient_Indicator",
    "contextual_information": "Contextual_Information",
    "delay_in_publication_indicator": "Delay_in_Publication_Indicator",
    "record_id": "Record_ID",
    "dispute_status_for_publication": "Dispute_Status_for_Publication",
    "related_product_indicator": "Related_Product_Indicator",
    **{
        f"{column_prefix}_{slot}": f"{header_prefix}_{slot}"
        for slot in PRODUCT_SLOTS
        for column_prefix, header_prefix in (
            ("product_covered", "Covered_or_Noncovered_Indicator"),
            ("product_type", "Indicate_Drug_or_Biological_or_Device_or_Medical_Supply"),
            ("product_category", "Product_Category_or_Therapeutic_Area"),
            ("product_name", "Name_of_Drug_or_Biological_or_Device_or_Medical_Supply"),
            ("product_ndc", "Associated_Drug_or_Biological_NDC"),
        )
    },
    "program_year": "Program_Year",
    "payment_publication_date": "Payment_Publication_Date",
}
RECORD_COLUMNS = tuple(HEADER_NAMES)
RECORD_SCHEMA = _build_schema(**dict.fromkeys(RECORD_COLUMNS, StringType()))

# Maps each field needed to build a payment to its source column in the wide record.
PAYMENT_SOURCE_COLUMNS = {
    "physician_id": "physician_profile_id",
    "date_payment": "date_of_payment",
    "record_id": "record_id",
    "payer": "payer",
    "amount": "total_amount_usdollars",
    "physician_specialty": "physician_specialty",
    "nature_of_payment": "nature_of_payment",
}
